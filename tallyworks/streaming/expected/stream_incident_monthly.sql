-- uses: stream_incident_clean
SELECT line_name, date_trunc('month', incident_date)::DATE AS month_start,
       count(*) AS incidents, sum(min_delay)::BIGINT AS total_min
FROM stream_incident_clean
WHERE incident_date IS NOT NULL
GROUP BY ALL
