-- uses: lines_with_product
WITH totals AS (
    SELECT sub_category, sum(profit) AS earned, (1000 * sum(discount))::HUGEINT / count(discount) AS per_mille,
           count(*) AS line_items
    FROM lines_with_product
    GROUP BY ALL
)
SELECT sub_category,
       round(per_mille) / 10 AS avg_discount_pct,
       round(earned)::DOUBLE AS total_profit,
       line_items,
       row_number() OVER (ORDER BY total_profit, sub_category NULLS FIRST)::INTEGER AS position
FROM totals
WHERE earned < 0
