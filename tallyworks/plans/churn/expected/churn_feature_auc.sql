-- The area as the rank-sum statistic, with tied values sharing their mean rank.
-- uses: churn_features
WITH ranked AS (
    SELECT feature, churn_flag,
           count(*) OVER (PARTITION BY feature, value) AS tied,
           rank() OVER (PARTITION BY feature ORDER BY value) + (tied - 1) / 2 AS place
    FROM churn_features JOIN clean_subscribers USING (subscriber_id)
)
SELECT feature,
       count(*) FILTER (churn_flag = 1) AS positives,
       count(*) FILTER (churn_flag = 0) AS negatives,
       (sum(place * churn_flag) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
