-- The customer segments that exact recency and frequency quintiles define; ties go by customer id.
--
-- ntile() would sort all customers in one task. Instead, up to 1023 ids drawn by hash cut the customers into
-- blocks of neighbouring ids. A customer's rank is the number of customers in earlier (value, block) cells plus
-- the rank inside the own cell. Only the cell counts, at most 1024 per distinct value, meet in one task.
WITH order_totals AS (
    SELECT order_id, sum(sales) AS sales FROM order_items GROUP BY order_id
),
spend AS (
    SELECT customer_id, round(sum(sales)) AS monetary FROM orders JOIN order_totals USING (order_id) GROUP BY ALL
),
buyers AS (
    SELECT customer_id,
           datediff((SELECT max(order_date) FROM orders), max(order_date)) AS recency_days,
           count(*) AS frequency
    FROM orders
    WHERE order_id IS NOT NULL
    GROUP BY customer_id
),
fences AS (
    SELECT sort_array(collect_list(customer_id)) AS ids
    FROM (SELECT customer_id FROM customers ORDER BY xxhash64(customer_id), customer_id LIMIT 1023)
),
blocked AS (
    SELECT * EXCEPT (ids),
           -- A binary search for the number of fences that the id has passed.
           aggregate(
               array(512, 256, 128, 64, 32, 16, 8, 4, 2, 1), 0,
               (passed, step) -> passed + if(get(ids, passed + step - 1) <= customer_id, step, 0)
           ) AS block
    FROM (SELECT *, (SELECT ids FROM fences) AS ids FROM buyers)
),
measured AS (
    SELECT *, stack(2, 'r', bigint(-recency_days), 'f', frequency) AS (measure, value) FROM blocked
),
cells AS (
    SELECT measure, value, block,
           sum(count(*)) OVER (PARTITION BY measure ORDER BY value, block) - count(*) AS earlier,
           sum(count(*)) OVER (PARTITION BY measure) AS total
    FROM measured
    GROUP BY measure, value, block
),
ranked AS (
    SELECT *, earlier + row_number() OVER (PARTITION BY measure, value, block ORDER BY customer_id) AS rank
    FROM measured JOIN cells USING (measure, value, block)
),
graded AS (
    SELECT *,
           CASE WHEN rank <= 2 * (total DIV 5) + least(2, total % 5) THEN -1
                WHEN rank > 3 * (total DIV 5) + least(3, total % 5) THEN 1
                ELSE 0 END AS grade
    FROM ranked
),
scored AS (
    SELECT customer_id, recency_days,
           max(grade) FILTER (WHERE measure = 'r') AS recent,
           max(grade) FILTER (WHERE measure = 'f') AS frequent
    FROM graded
    GROUP BY ALL
),
segments AS (
    SELECT CASE WHEN recent = 0 OR frequent = 0 THEN 'Regular'
                WHEN recent = 1 THEN if(frequent = 1, 'Champions', 'New / Promising')
                ELSE if(frequent = 1, 'At Risk (was loyal)', 'Lost') END AS segment,
           count(*) AS customers,
           double(round(try_divide(CAST(sum(monetary) AS DECIMAL(20, 0)), count(monetary)))) AS avg_lifetime_sales,
           double(round(CAST(sum(recency_days) AS DECIMAL(20, 0)) / count(*))) AS avg_days_since_order
    FROM scored JOIN spend ON scored.customer_id <=> spend.customer_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY customers DESC, segment) AS position FROM segments
