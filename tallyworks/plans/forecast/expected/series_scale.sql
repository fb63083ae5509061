-- uses: panel_smooth
SELECT target, district, period,
       greatest(avg(y) OVER (series ROWS 11 PRECEDING), avg(y) OVER series / 2, 1) AS scale
FROM panel_smooth
WINDOW series AS (PARTITION BY target, district ORDER BY period)
