-- Both extracts as one table, with a typed date and the name of a known line.
SELECT *,
       CASE upper(regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
           WHEN 'YU' THEN 'Line 1' WHEN 'BD' THEN 'Line 2' WHEN 'SRT' THEN 'Line 3' WHEN 'SHP' THEN 'Line 4'
       END AS line_name
FROM (
    SELECT log_date AS incident_date, log_time, day_name, station, code, min_delay, line FROM delay_archive
    UNION ALL BY NAME
    SELECT * EXCLUDE (log_date), TRY_CAST(regexp_extract(log_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS incident_date
    FROM delay_log
)
