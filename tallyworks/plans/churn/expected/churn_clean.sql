-- uses: clean_subscribers
SELECT subscriber_id, tenure, contract, monthly_charges, total_charges, churn_flag FROM clean_subscribers
