-- uses: delays
SELECT code,
       count(*) AS incidents,
       sum(min_delay)::BIGINT AS total_min,
       total_min / (SELECT sum(min_delay) FROM delays) AS share_of_minutes
FROM delays ANTI JOIN delay_codes USING (code)
GROUP BY code
