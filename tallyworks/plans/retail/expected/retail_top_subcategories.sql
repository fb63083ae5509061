-- uses: lines_with_product
WITH totals AS (
    SELECT category, sub_category, sum(sales) AS sold, sum(profit) AS earned FROM lines_with_product GROUP BY ALL
)
SELECT category, sub_category,
       round(sold)::DOUBLE AS revenue,
       round(earned)::DOUBLE AS profit,
       round(1000 * (earned * 10000)::HUGEINT / nullif(sold * 10000, 0)::HUGEINT) / 10 + 0 AS margin_pct,
       (SELECT 1 + count(*) FROM totals AS t WHERE t.sold > coalesce(totals.sold, -1e30))::INTEGER AS revenue_rank,
       row_number() OVER (
           ORDER BY profit DESC NULLS LAST, category NULLS FIRST, sub_category NULLS FIRST
       )::INTEGER AS position
FROM totals
QUALIFY position <= 10
