-- uses: lines_with_order
WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
           round(sum(sales))::DOUBLE AS monetary
    FROM lines_with_order
    GROUP BY ALL
)
SELECT customer_id,
       ((SELECT max(order_date) FROM retail_orders) - last_order)::INTEGER AS recency_days,
       frequency,
       monetary,
       ntile(5) OVER (ORDER BY last_order, customer_id NULLS FIRST)::INTEGER AS r,
       ntile(5) OVER (ORDER BY frequency, customer_id NULLS FIRST)::INTEGER AS f,
       ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id NULLS FIRST)::INTEGER AS m
FROM buyers
