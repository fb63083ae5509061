-- uses: panel_build, driver_series
WITH shocks AS (
    SELECT period, rate,
           unnest(['Baseline', 'Downside_+100bp', 'Upside_-100bp']) AS scenario,
           unnest([0, 1, -1]) AS shock
    FROM driver_series
    WHERE period = (SELECT max(period) FROM panel_build)
)
SELECT scenario, h, (period + to_months(h))::DATE AS period, rate + shock * least(h / 6, 1) AS rate
FROM (SELECT *, unnest(range(1, 37))::INTEGER AS h FROM shocks)
