-- Dangling and NULL references between raw tables, one row per reference.
SELECT 'order_detail.order_id' AS check_name,
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_header WHERE order_id IS NOT NULL)) AS dangling_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_detail
UNION ALL
SELECT 'order_detail.menu_item_id',
       count(*) FILTER (WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT menu_item_id FROM menu WHERE menu_item_id IS NOT NULL)),
       count(*) FILTER (WHERE menu_item_id IS NULL) FROM order_detail
UNION ALL
SELECT 'order_header.truck_id',
       count(*) FILTER (WHERE truck_id IS NOT NULL AND truck_id NOT IN (SELECT truck_id FROM truck WHERE truck_id IS NOT NULL)),
       count(*) FILTER (WHERE truck_id IS NULL) FROM order_header
UNION ALL
SELECT 'order_header.location_id',
       count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)),
       count(*) FILTER (WHERE location_id IS NULL) FROM order_header
UNION ALL
SELECT 'order_header.customer_id',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_loyalty WHERE customer_id IS NOT NULL)),
       count(*) FILTER (WHERE customer_id IS NULL) FROM order_header
UNION ALL
SELECT 'truck.franchise_id',
       count(*) FILTER (WHERE franchise_id IS NOT NULL AND franchise_id NOT IN (SELECT franchise_id FROM franchise WHERE franchise_id IS NOT NULL)),
       count(*) FILTER (WHERE franchise_id IS NULL) FROM truck
UNION ALL
SELECT 'truck.primary_city,country',
       count(*) FILTER (WHERE primary_city IS NOT NULL AND country IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM country c WHERE c.city = t.primary_city AND c.country = t.country)),
       count(*) FILTER (WHERE primary_city IS NULL OR country IS NULL) FROM truck t
