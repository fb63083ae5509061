-- uses: dated_sales
SELECT strftime(order_date, '%Y-%m') AS month,
       round_even(sum(sales)::DOUBLE, 0) + 0 AS sales,
       round_even(sum(profit)::DOUBLE, 0) + 0 AS profit,
       count(DISTINCT order_id) AS orders
FROM dated_sales
GROUP BY ALL
