-- uses: delays
SELECT (SELECT count(*) FROM logged_incidents) AS records_raw,
       count(*) AS delay_incidents,
       coalesce(sum(min_delay), 0)::BIGINT AS total_delay_minutes,
       round_even(10 * total_delay_minutes / 1440, 0) / 10 AS total_delay_days,
       round_even(10 * sum(min_delay) / count(*), 0) / 10 AS avg_delay_min,
       median(min_delay)::DOUBLE AS median_delay_min
FROM delays
