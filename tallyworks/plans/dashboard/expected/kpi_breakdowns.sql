-- uses: dated_sales
WITH totals AS (
    SELECT dimension, label,
           round_even(sum(sales)::DOUBLE, 0) + 0 AS sales,
           round_even(sum(profit)::DOUBLE, 0) + 0 AS profit
    FROM dated_sales UNPIVOT (label FOR dimension IN (category, segment, region))
    GROUP BY ALL
)
SELECT *, profit / nullif(sales, 0) AS margin FROM totals
