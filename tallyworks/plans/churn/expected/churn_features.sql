-- uses: clean_subscribers
WITH usable AS (SELECT * FROM clean_subscribers WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL),
answers AS (
    SELECT subscriber_id, question, coalesce(answer, 'nan') AS answer
    FROM usable UNPIVOT INCLUDE NULLS (answer FOR question IN (
        contract, internet_service, payment_method, online_security, tech_support,
        paperless_billing, senior_citizen, partner, dependents
    ))
),
levels AS (
    SELECT DISTINCT question, answer AS level FROM answers QUALIFY answer > min(answer) OVER (PARTITION BY question)
)
SELECT subscriber_id, question || '_' || level AS feature, (answer = level)::DOUBLE AS value
FROM answers JOIN levels USING (question)
UNION ALL SELECT subscriber_id, 'tenure', tenure::DOUBLE FROM usable
UNION ALL SELECT subscriber_id, 'monthly_charges', monthly_charges::DOUBLE FROM usable
