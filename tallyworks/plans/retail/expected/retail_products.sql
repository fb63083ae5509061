-- uses: kept_lines
SELECT product_id, product_name, category, sub_category
FROM kept_lines
QUALIFY row_id = min(row_id) OVER (PARTITION BY product_id)
