-- uses: retail_rfm_scores
WITH corners(recent, frequent, name) AS (
    VALUES (1, 1, 'Champions'), (1, -1, 'New / Promising'), (-1, 1, 'At Risk (was loyal)'), (-1, -1, 'Lost')
)
SELECT coalesce(name, 'Regular') AS segment,
       count(*) AS customers,
       round(sum(monetary) / count(monetary)) + 0 AS avg_lifetime_sales,
       round(sum(recency_days) / count(*)) AS avg_days_since_order,
       row_number() OVER (ORDER BY customers DESC, segment)::INTEGER AS position
FROM retail_rfm_scores LEFT JOIN corners ON sign(r - 3) = recent AND sign(f - 3) = frequent
GROUP BY name
