-- The sub-categories that lose money, worst first, with the plain mean of their discounts.
WITH product_totals AS (
    SELECT product_id, sum(profit) AS profit, sum(discount) AS discount, count(discount) AS discounts, count(*) AS items
    FROM order_items
    GROUP BY product_id
),
subcategories AS (
    SELECT sub_category,
           sum(profit) AS exact_profit,
           try_divide(sum(discount), sum(discounts)) AS mean_discount,
           sum(items) AS line_items
    FROM products JOIN product_totals USING (product_id)
    GROUP BY ALL
)
SELECT sub_category,
       double(100 * round(mean_discount, 3)) AS avg_discount_pct,
       double(round(exact_profit)) AS total_profit,
       line_items,
       row_number() OVER (ORDER BY round(exact_profit), sub_category) AS position
FROM subcategories
WHERE exact_profit < 0
