-- uses: retail_products
SELECT p.*, sales, profit, discount FROM kept_lines AS l JOIN retail_products AS p ON l.product_id = p.product_id
