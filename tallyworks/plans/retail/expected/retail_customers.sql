-- uses: kept_lines
SELECT customer_id, customer_name, segment FROM kept_lines QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
