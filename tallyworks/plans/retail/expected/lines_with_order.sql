-- uses: retail_orders
SELECT o.*, sales, profit FROM kept_lines AS l JOIN retail_orders AS o ON l.order_id = o.order_id
