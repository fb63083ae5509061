-- Revenue, profit and orders per year, with growth in rounded revenue over the previous year present.
WITH order_totals AS (
    SELECT order_id, sum(sales) AS sales, sum(profit) AS profit
    FROM order_items
    GROUP BY order_id
),
years AS (
    SELECT year(order_date) AS number,
           CAST(round(sum(sales)) AS DECIMAL(20, 0)) AS revenue,
           round(sum(profit)) AS profit,
           count(*) AS orders
    FROM orders JOIN order_totals USING (order_id)
    GROUP BY ALL
)
SELECT lpad(number, 4, '0') AS year,
       double(revenue) AS revenue,
       double(profit) AS profit,
       orders,
       double(round(try_divide(100 * (revenue - previous), previous), 1)) AS yoy_revenue_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY number) AS previous FROM years)
