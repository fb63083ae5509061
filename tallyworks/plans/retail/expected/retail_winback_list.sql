-- uses: retail_rfm_scores, retail_customers
SELECT customer_id, customer_name, segment, recency_days, frequency, monetary,
       row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS position
FROM retail_rfm_scores JOIN retail_customers USING (customer_id)
WHERE r < 3 AND f > 3
