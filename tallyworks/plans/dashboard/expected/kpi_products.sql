-- uses: dated_sales
WITH totals AS (
    SELECT category, sub_category,
           round_even(sum(sales)::DOUBLE, 0) + 0 AS sales,
           round_even(sum(profit)::DOUBLE, 0) + 0 AS profit,
           sum(quantity)::BIGINT AS quantity
    FROM dated_sales
    WHERE category IS NOT NULL AND sub_category IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       profit / nullif(sales, 0) AS margin,
       row_number() OVER (ORDER BY sales DESC, category, sub_category)::INTEGER AS position
FROM totals
