-- uses: current_lines
SELECT strftime(order_date, '%Y-%m') AS month,
       round_even(coalesce(sum(sales), 0)::DOUBLE, 0) + 0 AS sales,
       round_even(coalesce(sum(profit), 0)::DOUBLE, 0) + 0 AS profit,
       count(DISTINCT order_id) AS orders
FROM current_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
