-- uses: lines_with_product
WITH repriced AS (
    SELECT sub_category, sales, profit,
           CASE WHEN discount > 0.15 AND discount < 1 AND profit IS NOT NULL
                THEN sales * 0.85 / (1 - discount) - sales
           END AS gain
    FROM lines_with_product
)
SELECT sub_category,
       count(*) AS line_items,
       count(gain) AS repriced_lines,
       sum(sales)::DOUBLE AS revenue,
       sum(profit)::DOUBLE AS profit,
       sum(sales) + coalesce(fsum(gain), 0) AS capped_revenue,
       sum(repriced.profit) + coalesce(fsum(gain), 0) AS capped_profit,
       coalesce(sum(repriced.profit) < 0 AND capped_profit >= 0, false) AS stops_losing
FROM repriced
GROUP BY sub_category
