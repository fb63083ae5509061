-- uses: dated_lines
SELECT * REPLACE (coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit, coalesce(quantity, 0) AS quantity)
FROM dated_lines
WHERE order_date IS NOT NULL
