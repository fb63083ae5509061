-- uses: retail_orders, current_lines
WITH current_orders AS (
    SELECT order_id, order_date, ship_date, ship_mode, customer_id, city, state, region, postal_code
    FROM current_lines
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
),
differing AS (SELECT * FROM current_orders EXCEPT SELECT * FROM retail_orders)
SELECT d.order_id, if(o.order_date IS NULL, 'insert', 'update') AS change, d.* EXCLUDE (order_id)
FROM differing AS d LEFT JOIN retail_orders AS o ON d.order_id IS NOT DISTINCT FROM o.order_id
UNION ALL
SELECT o.order_id, 'delete', o.* EXCLUDE (order_id)
FROM retail_orders AS o ANTI JOIN current_orders AS c ON o.order_id IS NOT DISTINCT FROM c.order_id
