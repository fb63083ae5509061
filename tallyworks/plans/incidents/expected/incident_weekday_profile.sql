-- uses: delays
WITH week AS (
    SELECT dayname(make_date(2024, 1, day)) AS day_name, day::INTEGER AS position FROM range(1, 8) AS days(day)
)
SELECT day_name, position, sum(min_delay)::BIGINT AS total_min
FROM week LEFT JOIN delays USING (day_name)
GROUP BY ALL
