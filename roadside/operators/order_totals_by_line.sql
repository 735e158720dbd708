-- Each order's total spread over its lines by largest remainder, in steps of 0.0001.
WITH lines AS (
    SELECT DISTINCT ON (d.order_detail_id) d.order_detail_id, d.order_id, d.menu_item_id,
           (h.order_total * 10000)::HUGEINT AS total, coalesce((d.price * 10000)::HUGEINT, 0) AS price
    FROM order_detail d JOIN order_header h USING (order_id)
), weighted AS (
    SELECT *, CASE WHEN s = 0 THEN 1 ELSE price * sign(s) END::HUGEINT AS weight,
           CASE WHEN s = 0 THEN n ELSE abs(s) END::HUGEINT AS weights
    FROM (SELECT *, sum(price) OVER o AS s, count(*) OVER o AS n FROM lines WINDOW o AS (PARTITION BY order_id))
), floored AS (
    SELECT *, (total * weight - lost) // weights AS share
    FROM (SELECT *, ((total * weight) % weights + weights) % weights AS lost FROM weighted)
), placed AS (
    SELECT *, total - sum(share) OVER (PARTITION BY order_id) AS missing,
           row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_detail_id) AS place
    FROM floored
)
SELECT order_detail_id, order_id, menu_item_id,
       ((share + CASE WHEN place <= missing THEN 1 ELSE 0 END)::DECIMAL(34,0) * 0.0001)::DECIMAL(38,4) AS total_share
FROM placed
