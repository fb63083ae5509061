-- uses: parsed_returns
WITH months AS (
    SELECT period, first(mortgage_rate ORDER BY row_id) FILTER (mortgage_rate IS NOT NULL) AS own
    FROM parsed_returns
    WHERE period IS NOT NULL
    GROUP BY period
)
SELECT period,
       coalesce(
           last_value(own IGNORE NULLS) OVER (ORDER BY period), last_value(own IGNORE NULLS) OVER (ORDER BY period DESC)
       ) AS rate,
       own IS NULL AS filled
FROM months
