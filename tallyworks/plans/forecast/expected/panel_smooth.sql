-- uses: panel_build
WITH calendar AS (
    SELECT target, district, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM panel_build
    GROUP BY target, district
)
SELECT target, district, period,
       avg(coalesce(p.y, 0)) OVER quarter AS y,
       avg(coalesce(p.uc, 0)) OVER quarter AS uc,
       p.y IS NULL AS inserted
FROM calendar LEFT JOIN panel_build AS p USING (target, district, period)
WINDOW quarter AS (PARTITION BY target, district ORDER BY period ROWS 2 PRECEDING)
