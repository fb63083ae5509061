WITH parsed AS (
    SELECT * EXCLUDE (total_charges),
           TRY_CAST(regexp_extract(total_charges, '^[\s\pZ]*([-+.\deE]+)[\s\pZ]*$', 1) AS DOUBLE) AS total_charges,
           (churn IS NOT DISTINCT FROM 'Yes')::INTEGER AS churn_flag
    FROM subscribers
)
SELECT * FROM parsed WHERE isfinite(total_charges)
