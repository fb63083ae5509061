-- uses: clean_subscribers
SELECT dimension, level,
       count(*) AS customers,
       round_even(1000 * sum(churn_flag) / count(*), 0) / 1000 AS churn_rate,
       row_number() OVER (PARTITION BY dimension ORDER BY avg(churn_flag) DESC, level)::INTEGER AS position
FROM (SELECT *, 'all' AS overall FROM clean_subscribers)
UNPIVOT (level FOR dimension IN (overall, contract, internet_service, payment_method))
GROUP BY dimension, level
