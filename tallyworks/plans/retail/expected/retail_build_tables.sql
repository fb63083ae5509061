-- uses: retail_customers, retail_products, retail_orders
SELECT 'customers' AS table_name, count(*) AS row_count FROM retail_customers
UNION ALL SELECT 'products', count(*) FROM retail_products
UNION ALL SELECT 'orders', count(*) FROM retail_orders
UNION ALL SELECT 'order_items', count(*) FROM kept_lines
UNION ALL SELECT 'rejects', count(*) FROM order_lines ANTI JOIN kept_lines USING (row_id)
