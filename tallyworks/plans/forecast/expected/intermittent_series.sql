-- uses: panel_build
SELECT target, district,
       count(*) AS months,
       count(*) FILTER (y = 0) AS zero_months,
       zero_months / months AS zero_share,
       10 * zero_months >= 3 * months AS intermittent
FROM panel_build
GROUP BY target, district
