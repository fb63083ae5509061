-- uses: delays
WITH causes AS (
    SELECT station_clean, cause,
           row_number() OVER (PARTITION BY station_clean ORDER BY sum(min_delay) DESC, cause) AS place
    FROM delays
    WHERE cause IS NOT NULL
    GROUP BY station_clean, cause
),
listed AS (
    SELECT station_clean, string_agg(cause, ' | ' ORDER BY place) AS top_causes
    FROM causes
    WHERE place <= 3
    GROUP BY ALL
)
SELECT station_clean,
       count(*) AS incidents,
       sum(min_delay)::BIGINT AS total_min,
       median(min_delay::DOUBLE) AS median_min,
       greatest(1.4826 * mad(min_delay::DOUBLE), 0.05) AS spread_min,
       top_causes
FROM delays LEFT JOIN listed USING (station_clean)
WHERE station_clean IS NOT NULL
GROUP BY station_clean, top_causes
