-- uses: panel_smooth
WITH paired AS (
    SELECT *, unnest([(last_month - INTERVAL 12 MONTH)::DATE, last_month]) AS origin, unnest([12, 36]) AS horizon
    FROM (SELECT *, max(period) OVER () AS last_month FROM panel_smooth)
),
histories AS (
    SELECT target, district, origin, horizon, list(y ORDER BY period DESC) AS newest_first
    FROM paired
    WHERE period <= origin
    GROUP BY ALL
)
SELECT target, district, origin, h,
       (origin + to_months(h))::DATE AS period,
       newest_first[if(len(newest_first) < 12, 1, 12 - (h - 1) % 12)] AS naive
FROM (SELECT *, unnest(range(1, horizon + 1))::INTEGER AS h FROM histories)
