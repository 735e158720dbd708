-- Waiting times per truck and number of orders still open, counted order by order.
WITH t AS (
    SELECT DISTINCT order_id, truck_id, order_ts,
           regexp_replace(served_ts, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS served
    FROM order_header WHERE truck_id IS NOT NULL
), o AS (
    SELECT * FROM (
        SELECT order_id, truck_id, order_ts,
               CASE WHEN regexp_full_match(served, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    THEN try_cast(served AS TIMESTAMP) END AS served_at
        FROM t
    ) WHERE served_at >= order_ts
), counted AS (
    SELECT a.order_id, a.truck_id, epoch_us(a.served_at) - epoch_us(a.order_ts) AS wait, count(b.order_id) AS open_orders
    FROM o a LEFT JOIN o b ON b.truck_id = a.truck_id AND b.order_ts < a.order_ts AND b.served_at > a.order_ts
    GROUP BY ALL
)
SELECT truck_id, open_orders, count(*) AS orders, avg(wait) / 1e6 AS avg_wait_seconds, max(wait) / 1e6 AS max_wait_seconds
FROM counted GROUP BY ALL
