-- Orders whose amount differs from their line total, or with unpriced lines.
WITH h AS (SELECT DISTINCT order_id, order_amount FROM order_header),
l AS (
  SELECT order_id, CAST(coalesce(sum(price), 0) AS DECIMAL(38,4)) AS line_total,
         count(*) AS line_count, count(*) FILTER (WHERE price IS NULL) AS null_price_lines
  FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1
),
j AS (
  SELECT h.order_id, h.order_amount, coalesce(l.line_total, 0) AS line_total,
         coalesce(l.line_count, 0) AS line_count, coalesce(l.null_price_lines, 0) AS null_price_lines
  FROM h LEFT JOIN l ON h.order_id = l.order_id
)
SELECT order_id, order_amount, CAST(line_total AS DECIMAL(38,4)) AS line_total,
       CAST(line_count AS BIGINT) AS line_count, CAST(null_price_lines AS BIGINT) AS null_price_lines,
       CAST(order_amount - line_total AS DECIMAL(38,4)) AS difference
FROM j WHERE order_amount - line_total <> 0 OR null_price_lines > 0
