-- uses: lines_with_order
WITH years AS (
    SELECT printf('%04d', year(order_date)) AS year,
           round(sum(sales))::DOUBLE AS revenue,
           round(sum(profit))::DOUBLE AS profit,
           count(DISTINCT order_id) AS orders
    FROM lines_with_order
    GROUP BY ALL
)
SELECT this.*, round(1000 * (this.revenue - earlier.revenue) / nullif(earlier.revenue, 0)) / 10 + 0 AS yoy_revenue_pct
FROM years AS this ASOF LEFT JOIN years AS earlier ON this.year > earlier.year
