-- uses: delays
WITH dated AS (SELECT date_trunc('month', incident_date)::DATE AS month_start, min_delay FROM delays),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM dated
)
SELECT month_start,
       count(min_delay) AS incidents,
       coalesce(sum(min_delay), 0)::BIGINT AS total_min,
       total_min / 60 AS total_hours
FROM calendar LEFT JOIN dated USING (month_start)
GROUP BY month_start
