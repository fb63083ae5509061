-- uses: kept_lines
WITH claims AS (
    SELECT 'customer' AS entity, customer_id AS entity_id, row_id, [customer_name, segment] AS claim FROM kept_lines
    UNION ALL
    SELECT 'product', product_id, row_id, [product_name, category, sub_category] FROM kept_lines
    UNION ALL
    SELECT 'order', order_id, row_id,
           [order_date::VARCHAR, ship_date::VARCHAR, ship_mode, customer_id, city, state, region, postal_code]
    FROM kept_lines
),
judged AS (SELECT *, first(claim) OVER (PARTITION BY entity, entity_id ORDER BY row_id) AS winner FROM claims)
SELECT entity, entity_id,
       count(DISTINCT claim) AS versions,
       count(*) AS line_count,
       count(*) FILTER (claim IS DISTINCT FROM winner) AS overruled_lines
FROM judged
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id
HAVING versions >= 2
