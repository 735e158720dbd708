-- Runs of a truck's orders with no gap over 30 minutes.
WITH o AS (SELECT DISTINCT order_id, truck_id, order_ts, order_amount FROM order_header WHERE truck_id IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(order_ts) OVER w IS NULL OR order_ts > lag(order_ts) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM o WINDOW w AS (PARTITION BY truck_id ORDER BY order_ts)
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY truck_id ORDER BY order_ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT truck_id, min(order_ts) AS session_start, max(order_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(38,4)) AS amount
FROM s GROUP BY truck_id, sid
