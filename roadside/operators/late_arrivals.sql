-- Order rows delivered in a yearly folder other than their order's year.
WITH order_years AS (
  SELECT order_id, CAST(year(min(order_ts)) AS INTEGER) AS event_year FROM order_header GROUP BY 1
),
rows_ AS (
  SELECT 'order_header' AS table_name, CAST(year(order_ts) AS INTEGER) AS event_year, year, order_id
  FROM order_header WHERE year IS NOT NULL
  UNION ALL
  SELECT 'order_detail', o.event_year, d.year, d.order_id
  FROM order_detail d JOIN order_years o ON d.order_id = o.order_id WHERE d.year IS NOT NULL
)
SELECT table_name, event_year, year, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM rows_ WHERE year <> event_year GROUP BY 1, 2, 3
