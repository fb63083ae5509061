-- uses: retail_customers
WITH activity AS (
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
           count(DISTINCT order_id) AS orders, coalesce(sum(sales), 0)::DECIMAL(28, 4) AS total_sales
    FROM kept_lines
    GROUP BY ALL
)
SELECT * FROM retail_customers JOIN activity USING (customer_id)
