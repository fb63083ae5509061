-- uses: panel_smooth, driver_series
WITH levels AS (
    SELECT s.*, rate,
           CASE WHEN count(*) OVER past >= 6 THEN avg(y) OVER past END AS level,
           CASE WHEN count(*) OVER past >= 6 THEN avg(uc) OVER past END AS stock_level
    FROM panel_smooth AS s ASOF LEFT JOIN driver_series AS d ON s.period >= d.period
    WINDOW past AS (PARTITION BY target, district ORDER BY s.period ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
lagged AS (
    SELECT target, district, period, level, ys,
           lag(ys, 1) OVER series AS ys_lag1,
           lag(ys, 3) OVER series AS ys_lag3,
           lag(ys, 6) OVER series AS ys_lag6,
           lag(ucs, 6) OVER series AS ucs_lag6,
           lag(ucs, 12) OVER series AS ucs_lag12,
           sin(2 * pi() * month(period) / 12) AS month_sin,
           cos(2 * pi() * month(period) / 12) AS month_cos,
           coalesce(lag(rate, 6) OVER series - lag(rate, 18) OVER series, 0) AS rate_d12
    FROM (SELECT *, y / nullif(level, 0) AS ys, uc / nullif(stock_level, 0) AS ucs FROM levels)
    WINDOW series AS (PARTITION BY target, district ORDER BY period)
)
SELECT *, ys + ys_lag1 + ys_lag3 + ys_lag6 + ucs_lag6 + ucs_lag12 IS NOT NULL AS complete FROM lagged
