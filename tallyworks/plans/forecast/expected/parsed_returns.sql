-- All housing returns, with null for a month or a figure that cannot be read.
SELECT row_id, district, dwelling_type, surveyed,
       TRY_CAST(regexp_extract(report_month, '^\d{4}-\d\d$') || '-01' AS DATE) AS period,
       nullif(nullif(TRY_CAST(regexp_extract(
           replace(COLUMNS(['completions', 'under_construction', 'mortgage_rate']), ',', ''),
           '^[\s\pZ]*([-+.\deE]+)[\s\pZ]*$', 1
       ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM housing_months
