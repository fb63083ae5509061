-- uses: lines_with_product
SELECT sub_category, discount,
       count(*) AS line_items,
       count(*) FILTER (profit < 0) AS loss_lines,
       round(sum(sales))::DOUBLE AS revenue,
       round(sum(profit))::DOUBLE AS profit,
       round(1000 * (sum(profit) * 10000)::HUGEINT / nullif(sum(sales) * 10000, 0)::HUGEINT) / 10 + 0 AS margin_pct
FROM lines_with_product
GROUP BY sub_category, discount
