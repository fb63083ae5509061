-- uses: delays
SELECT line_name,
       count(*) AS incidents,
       sum(min_delay)::BIGINT AS total_min,
       round_even(10 * total_min / incidents, 0) / 10 AS avg_min,
       total_min / 60 AS total_hours,
       row_number() OVER (ORDER BY total_min DESC, line_name)::INTEGER AS position
FROM delays
GROUP BY line_name
