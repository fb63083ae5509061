-- uses: lines_with_order
WITH spend AS (
    SELECT customer_id, year(order_date) AS number, coalesce(sum(sales), 0) AS sales,
           year(order_date) = min(year(order_date)) OVER (PARTITION BY customer_id) AS is_first
    FROM lines_with_order
    GROUP BY customer_id, year(order_date)
), moves AS (
    SELECT coalesce(this.number, earlier.number + 1) AS number,
           coalesce(earlier.sales, 0) AS opening,
           coalesce(this.sales, 0) - coalesce(earlier.sales, 0) AS change,
           CASE WHEN coalesce(this.customer_id, earlier.customer_id) IS NULL THEN 'unattributed'
                WHEN this.is_first THEN 'new'
                WHEN earlier.number IS NULL THEN 'won_back'
                WHEN this.number IS NULL THEN 'lost'
                WHEN this.sales > earlier.sales THEN 'expansion'
                ELSE 'contraction' END AS kind
    FROM spend AS this FULL JOIN spend AS earlier
        ON this.customer_id IS NOT DISTINCT FROM earlier.customer_id AND this.number = earlier.number + 1
)
SELECT printf('%04d', number) AS year,
       sum(opening)::DOUBLE AS previous_revenue,
       sum(if(kind = 'unattributed', change, 0))::DOUBLE AS unattributed,
       sum(if(kind = 'new', change, 0))::DOUBLE AS new,
       sum(if(kind = 'won_back', change, 0))::DOUBLE AS won_back,
       sum(if(kind = 'lost', change, 0))::DOUBLE AS lost,
       sum(if(kind = 'expansion', change, 0))::DOUBLE AS expansion,
       sum(if(kind = 'contraction', change, 0))::DOUBLE AS contraction,
       sum(opening + change)::DOUBLE AS revenue
FROM moves
WHERE number <= (SELECT max(number) FROM spend)
GROUP BY number
