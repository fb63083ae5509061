-- Mean days from order to shipment by ship mode and region.
WITH lanes AS (
    SELECT ship_mode, region, CAST(sum(datediff(ship_date, order_date)) AS DECIMAL(20, 0)) AS days, count(*) AS orders
    FROM orders
    GROUP BY ALL
)
SELECT ship_mode, region,
       double(round(days / orders, 1)) AS avg_ship_days,
       orders,
       row_number() OVER (ORDER BY ship_mode, region) AS position
FROM lanes
