-- uses: delays
SELECT station_clean,
       count(*) AS incidents,
       sum(min_delay)::BIGINT AS total_min,
       total_min / 60 AS total_hours,
       row_number() OVER (ORDER BY total_min DESC, station_clean)::INTEGER AS position
FROM delays
WHERE station_clean IS NOT NULL
GROUP BY station_clean
QUALIFY position <= 10
