-- uses: order_ages
SELECT printf('%04d', year(joined)) AS cohort_year,
       count(*) AS new_customers,
       round(1000 * count(*) FILTER (came_back) / count(*)) / 10 AS retained_12m_pct
FROM (SELECT customer_id, joined, bool_or(months_since BETWEEN 1 AND 12) AS came_back FROM order_ages GROUP BY ALL)
GROUP BY cohort_year
