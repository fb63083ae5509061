-- uses: delays
SELECT hour::INTEGER AS hour, count(min_delay) AS incidents, coalesce(sum(min_delay), 0)::BIGINT AS total_min
FROM range(24) AS clock(hour) LEFT JOIN delays USING (hour)
GROUP BY ALL
