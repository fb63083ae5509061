-- uses: logged_incidents, cause_text_repair
SELECT log_id,
       incident_date,
       TRY_CAST(regexp_extract(log_time, '^[\t-\r\x85\pZ]*([+-]?\d+)[\t-\r\x85\pZ]*(:|$)', 1) AS INTEGER) AS hour,
       day_name,
       line_name,
       regexp_replace(
           regexp_replace(upper(station), '(?s)[\t-\r\x85\pZ]+((BD |YUS )?STATION|TO .*)$', ''),
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
       ) AS station_clean,
       code,
       cause,
       min_delay
FROM logged_incidents LEFT JOIN cause_text_repair USING (code)
WHERE min_delay > 0 AND line_name IS NOT NULL
