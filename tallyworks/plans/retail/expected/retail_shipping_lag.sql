-- uses: retail_orders
SELECT ship_mode, region,
       round(10 * sum(ship_date - order_date) / count(*)) / 10 + 0 AS avg_ship_days,
       count(*) AS orders,
       row_number() OVER (ORDER BY ship_mode NULLS FIRST, region NULLS FIRST)::INTEGER AS position
FROM retail_orders
GROUP BY ship_mode, region
