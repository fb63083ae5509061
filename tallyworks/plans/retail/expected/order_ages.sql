-- uses: retail_orders
SELECT customer_id,
       min(order_date) OVER (PARTITION BY customer_id) AS joined,
       date_diff('month', joined, order_date)::INTEGER AS months_since
FROM retail_orders
WHERE customer_id IS NOT NULL
