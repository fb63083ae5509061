-- uses: kept_lines
SELECT order_id, order_date, ship_date, ship_mode, customer_id, city, state, region, postal_code
FROM kept_lines
QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
