-- Yearly units, sales, cost of goods and margin per menu item.
WITH lines AS (SELECT DISTINCT * FROM (SELECT h.order_id, h.truck_id, h.order_ts, CAST(h.order_ts AS DATE) AS order_ts_date,
         d.order_detail_id, d.line_number, m.truck_brand_name, m.menu_type, t.primary_city,
         t.region, t.country, t.franchise_flag, t.franchise_id,
         f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
         h.location_id, d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price, d.price,
         h.order_amount, h.order_tax_amount, h.order_discount_amount, h.order_total
  FROM order_detail d
  JOIN order_header h ON d.order_id = h.order_id
  JOIN truck t ON h.truck_id = t.truck_id
  JOIN franchise f ON t.franchise_id = f.franchise_id
  JOIN locations l ON h.location_id = l.location_id
  JOIN menu m ON d.menu_item_id = m.menu_item_id)),
agg AS (
  SELECT l.menu_item_id, CAST(year(l.order_ts) AS INTEGER) AS year, l.menu_item_name,
         CAST(sum(l.quantity) AS BIGINT) AS units,
         CAST(coalesce(sum(l.price), 0) AS DECIMAL(38,4)) AS sales,
         CAST(coalesce(sum(CASE WHEN l.price IS NOT NULL THEN l.quantity * m.cost_of_goods_usd END), 0) AS DECIMAL(38,4)) AS cost
  FROM lines l LEFT JOIN menu m ON l.menu_item_id = m.menu_item_id
  GROUP BY 1, 2, 3
)
SELECT *, CAST(sales - cost AS DECIMAL(38,4)) AS margin FROM agg
