-- Orders, spend, activity span and favourite truck of each ordering member.
WITH orders AS (
  SELECT DISTINCT * FROM order_header
  WHERE customer_id IN (SELECT customer_id FROM customer_loyalty)
),
totals AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders,
         CAST(sum(order_total) AS DECIMAL(38,4)) AS total_spent,
         min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
  FROM orders GROUP BY 1
),
per_truck AS (
  SELECT customer_id, truck_id, count(DISTINCT order_id) AS n
  FROM orders WHERE truck_id IS NOT NULL GROUP BY 1, 2
),
fav AS (
  SELECT customer_id, truck_id AS favourite_truck_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, truck_id ASC) AS r FROM per_truck
  ) WHERE r = 1
)
SELECT t.*, f.favourite_truck_id FROM totals t LEFT JOIN fav f USING (customer_id)
