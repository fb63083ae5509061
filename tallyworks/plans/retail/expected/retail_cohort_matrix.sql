-- uses: order_ages
WITH aged AS (SELECT strftime(joined, '%Y-%m') AS cohort, * FROM order_ages),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM aged GROUP BY ALL)
SELECT cohort, months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       active_customers / cohort_size AS active_share
FROM aged JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
