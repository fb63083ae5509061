-- uses: clean_subscribers
WITH bands(band, band_no, shortest, longest) AS (
    VALUES ('0-6m', 1, 1, 6), ('7-12m', 2, 7, 12), ('13-24m', 3, 13, 24), ('25-48m', 4, 25, 48), ('49-72m', 5, 49, 72)
)
SELECT band, band_no, count(*) AS customers, round_even(1000 * sum(churn_flag) / count(*), 0) / 1000 AS churn_rate
FROM clean_subscribers JOIN bands ON tenure BETWEEN shortest AND longest
GROUP BY band, band_no
