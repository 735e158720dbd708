-- Order lines the flattened view drops, with the first failing check.
WITH checks AS (
  SELECT h.order_id,
         bool_or(t.truck_id IS NOT NULL) AS has_truck,
         bool_or(t.truck_id IS NOT NULL AND f.franchise_id IS NOT NULL) AS has_franchise,
         bool_or(l.location_id IS NOT NULL) AS has_location
  FROM order_header h
  LEFT JOIN truck t ON h.truck_id = t.truck_id
  LEFT JOIN (SELECT DISTINCT franchise_id FROM franchise) f ON t.franchise_id = f.franchise_id
  LEFT JOIN (SELECT DISTINCT location_id FROM locations) l ON h.location_id = l.location_id
  GROUP BY 1
),
tagged AS (
  SELECT d.order_detail_id, d.order_id, d.menu_item_id, d.year,
         CASE WHEN c.order_id IS NULL THEN 'no_header'
              WHEN NOT c.has_truck THEN 'no_truck'
              WHEN NOT c.has_franchise THEN 'no_franchise'
              WHEN NOT c.has_location THEN 'no_location'
              WHEN m.menu_item_id IS NULL THEN 'no_menu_item' END AS reason
  FROM order_detail d
  LEFT JOIN checks c ON d.order_id = c.order_id
  LEFT JOIN (SELECT DISTINCT menu_item_id FROM menu) m ON d.menu_item_id = m.menu_item_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL
