-- uses: delays
SELECT cause,
       count(*) AS incidents,
       sum(min_delay)::BIGINT AS total_min,
       row_number() OVER (ORDER BY total_min DESC, cause)::INTEGER AS position
FROM delays
WHERE cause IS NOT NULL
GROUP BY cause
QUALIFY position <= 10
