-- uses: dated_lines
SELECT * FROM dated_lines WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
