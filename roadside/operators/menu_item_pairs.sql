WITH bought AS (
    SELECT DISTINCT d.order_id, d.menu_item_id
    FROM order_detail d
    JOIN order_header h ON h.order_id = d.order_id
    JOIN truck t ON t.truck_id = h.truck_id
    JOIN franchise f ON f.franchise_id = t.franchise_id
    JOIN locations l ON l.location_id = h.location_id
    JOIN menu m ON m.menu_item_id = d.menu_item_id
    WHERE d.quantity > 0
), items AS (
    SELECT menu_item_id, count(*) AS orders,
           (SELECT min(menu_item_name) FROM menu m WHERE m.menu_item_id = b.menu_item_id) AS name
    FROM bought b GROUP BY menu_item_id
), pairs AS (
    SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
    GROUP BY ALL
), baskets AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM bought)
SELECT item_a, item_b, a.name AS item_a_name, b.name AS item_b_name, orders_together,
       a.orders AS orders_a, b.orders AS orders_b, orders_together / n AS support,
       orders_together * n / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs, baskets, items a, items b
WHERE a.menu_item_id = item_a AND b.menu_item_id = item_b
