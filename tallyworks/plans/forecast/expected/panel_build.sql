-- uses: parsed_returns
WITH shares AS (
    SELECT *,
           unnest(['Total', 'Multi', 'Single']) AS target,
           unnest([
               dwelling_type IN ('Multi-Unit', 'Single-Detached'),
               dwelling_type = 'Multi-Unit',
               dwelling_type = 'Single-Detached'
           ]) AS counts
    FROM parsed_returns
    WHERE surveyed = 'Yes' AND period IS NOT NULL AND district <> 'All Districts (Total)' AND dwelling_type IS NOT NULL
),
districts AS (
    SELECT target, district, period,
           coalesce(sum(completions) FILTER (counts), 0) AS y,
           coalesce(sum(under_construction) FILTER (counts), 0) AS uc
    FROM shares
    GROUP BY ALL
)
SELECT *, false AS is_total FROM districts
UNION ALL
SELECT target, 'All Districts (Total)', period, sum(y), sum(uc), true FROM districts GROUP BY target, period
