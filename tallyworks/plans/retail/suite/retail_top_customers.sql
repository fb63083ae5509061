-- The five customer names with the most revenue in each region.
-- Sales are added up before each join, so a customer with very many orders is one row per region.
WITH order_totals AS (
    SELECT order_id, sum(sales) AS sales FROM order_items GROUP BY order_id
),
spend AS (
    SELECT region, customer_id, sum(sales) AS sales FROM orders JOIN order_totals USING (order_id) GROUP BY ALL
),
names AS (
    SELECT region, customer_name, sum(sales) AS sales FROM spend JOIN customers USING (customer_id) GROUP BY ALL
)
SELECT region, customer_name, double(round(sales)) AS revenue, position
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY sales DESC, customer_name) AS position FROM names)
WHERE position <= 5
