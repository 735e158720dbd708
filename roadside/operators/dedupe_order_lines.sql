-- Distinct order lines (NULL equal to NULL) with how often each occurs.
SELECT order_detail_id, order_id, menu_item_id, discount_id, line_number, quantity, unit_price,
       price, order_item_discount_amount, year, count(*) AS copies
FROM order_detail GROUP BY ALL
