-- uses: order_lines_upsert
SELECT * REPLACE (
    try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE AS order_date,
    try_strptime(regexp_extract(ship_date, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE AS ship_date
)
FROM order_lines_upsert
