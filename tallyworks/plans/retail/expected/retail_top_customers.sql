-- uses: lines_with_order, retail_customers
SELECT region, customer_name,
       round(sum(sales))::DOUBLE AS revenue,
       row_number() OVER (
           PARTITION BY region ORDER BY sum(sales) DESC NULLS LAST, customer_name NULLS FIRST
       )::INTEGER AS position
FROM lines_with_order JOIN retail_customers USING (customer_id)
GROUP BY region, customer_name
QUALIFY position <= 5
