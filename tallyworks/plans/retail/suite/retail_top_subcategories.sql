-- The ten most profitable sub-categories, with margin and their revenue rank among all of them.
-- Items are added up per product first, so a best seller is one row in the join.
WITH product_totals AS (
    SELECT product_id, sum(sales) AS sales, sum(profit) AS profit
    FROM order_items
    GROUP BY product_id
),
subcategories AS (
    SELECT category, sub_category,
           CAST(sum(sales) AS DECIMAL(22, 4)) AS exact_sales,
           CAST(sum(profit) AS DECIMAL(22, 4)) AS exact_profit
    FROM products JOIN product_totals USING (product_id)
    GROUP BY ALL
),
ranked AS (
    SELECT category, sub_category,
           double(round(exact_sales)) AS revenue,
           double(round(exact_profit)) AS profit,
           double(100 * round(try_divide(exact_profit, exact_sales), 3)) AS margin_pct,
           rank() OVER (ORDER BY exact_sales DESC) AS revenue_rank,
           row_number() OVER (ORDER BY round(exact_profit) DESC, category, sub_category) AS position
    FROM subcategories
)
SELECT * FROM ranked WHERE position <= 10
