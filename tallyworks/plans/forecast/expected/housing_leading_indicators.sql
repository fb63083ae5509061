WITH returns AS (
    SELECT row_id, district, dwelling_type, surveyed,
           TRY_CAST(regexp_extract(report_month, '^\d{4}-\d\d$') || '-01' AS DATE) AS period,
           unnest([
               'completions', 'housing_starts', 'under_construction', 'mortgage_rate', 'policy_rate', 'permit_value'
           ]) AS indicator,
           unnest([completions, housing_starts, under_construction, mortgage_rate, policy_rate, permit_value]) AS typed
    FROM housing_months
),
figures AS (
    SELECT *,
           indicator IN ('mortgage_rate', 'policy_rate', 'permit_value') AS is_shared,
           TRY_CAST(regexp_extract(replace(typed, ',', ''), '^[\s\pZ]*([-+.\deE]+)[\s\pZ]*$', 1) AS DOUBLE) AS number,
           CASE WHEN isfinite(number) THEN number END AS value
    FROM returns
    WHERE period IS NOT NULL
),
sums AS (
    SELECT target, indicator, period, coalesce(district, 'All Districts (Total)') AS series,
           coalesce(sum(value) FILTER (
               dwelling_type = 'Multi-Unit' AND target <> 'Single'
               OR dwelling_type = 'Single-Detached' AND target <> 'Multi'
           ), 0) AS value
    FROM (SELECT *, unnest(['Total', 'Multi', 'Single']) AS target FROM figures)
    WHERE NOT is_shared AND surveyed = 'Yes' AND district <> 'All Districts (Total)' AND dwelling_type IS NOT NULL
    GROUP BY target, indicator, period, ROLLUP (district)
),
smoothed AS (
    SELECT target, indicator, series, period,
           avg(coalesce(value, 0)) OVER quarter AS value
    FROM (
        SELECT target, indicator, series,
               unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM sums
        GROUP BY target, indicator, series
    ) LEFT JOIN sums USING (target, indicator, series, period)
    WINDOW quarter AS (PARTITION BY target, indicator, series ORDER BY period ROWS 2 PRECEDING)
),
scaled AS (
    SELECT target, indicator, series, period,
           CASE WHEN count(*) OVER past >= 6 THEN value / nullif(avg(value) OVER past, 0) END AS value
    FROM smoothed
    WINDOW past AS (PARTITION BY target, indicator, series ORDER BY period ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
filled AS (
    SELECT indicator, period,
           coalesce(
               last_value(own IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY period),
               last_value(own IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY period DESC)
           ) AS value
    FROM (
        SELECT indicator, period, first(value ORDER BY row_id) FILTER (value IS NOT NULL) AS own
        FROM figures
        WHERE is_shared
        GROUP BY ALL
    )
),
leads AS (
    SELECT * FROM scaled WHERE indicator <> 'completions'
    UNION ALL
    SELECT target, now.indicator, series, now.period, now.value - past.value
    FROM filled AS now
    JOIN filled AS past ON past.indicator = now.indicator AND past.period + INTERVAL 12 MONTH = now.period,
        (SELECT DISTINCT target, series FROM sums)
),
wanted AS (
    SELECT *, unnest(range(1, 19))::INTEGER AS lag_months
    FROM (
        SELECT target, series, period, value AS y,
               unnest([
                   'housing_starts', 'under_construction', 'mortgage_rate', 'policy_rate', 'permit_value'
               ]) AS indicator
        FROM scaled
        WHERE indicator = 'completions'
    )
),
measured AS (
    SELECT w.target, w.indicator, lag_months,
           count(y * value) AS pairs,
           CASE WHEN regr_sxx(y, value) > 1e-20 AND regr_syy(y, value) > 1e-20 THEN corr(y, value) END AS correlation
    FROM wanted AS w
    LEFT JOIN leads AS l
        ON (l.target, l.indicator, l.series, l.period)
            = (w.target, w.indicator, w.series, (w.period - to_months(lag_months))::DATE)
    GROUP BY ALL
)
SELECT *,
       correlation IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY target, indicator ORDER BY round(abs(correlation), 12) DESC, lag_months
       ) AS strongest
FROM measured
