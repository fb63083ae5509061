-- By year of first order, the share of customers who order again 1 to 12 calendar months later.
-- A customer is reduced to the set of months with an order, which the calendar bounds.
WITH histories AS (
    SELECT trunc(min(order_date), 'month') AS cohort, collect_set(trunc(order_date, 'month')) AS months
    FROM orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
years AS (
    SELECT year(cohort) AS number,
           count(*) AS new_customers,
           count_if(exists(months, month -> month > cohort AND month <= add_months(cohort, 12))) AS retained
    FROM histories
    GROUP BY ALL
)
SELECT lpad(number, 4, '0') AS cohort_year,
       new_customers,
       double(100 * round(CAST(retained AS DECIMAL(19, 0)) / new_customers, 3)) AS retained_12m_pct
FROM years
ORDER BY cohort_year
