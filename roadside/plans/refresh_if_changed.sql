-- The guarded orders refresh right after the initial load runs, with the
-- initial view rows pending.
SELECT 'orders_update' AS job_name, true AS has_data, true AS ran, count(*) AS rows_pending FROM (
SELECT h.order_id, h.truck_id, h.order_ts, CAST(h.order_ts AS DATE) AS order_ts_date,
         d.order_detail_id, d.line_number, m.truck_brand_name, m.menu_type, t.primary_city,
         t.region, t.country, t.franchise_flag, t.franchise_id,
         f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
         h.location_id, d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price, d.price,
         h.order_amount, h.order_tax_amount, h.order_discount_amount, h.order_total
  FROM (SELECT * FROM order_detail WHERE year IN (2021, 2022, 2023)) d
  JOIN (SELECT * FROM order_header WHERE year IN (2021, 2022, 2023)) h ON d.order_id = h.order_id
  JOIN truck t ON h.truck_id = t.truck_id
  JOIN franchise f ON t.franchise_id = f.franchise_id
  JOIN locations l ON h.location_id = l.location_id
  JOIN menu m ON d.menu_item_id = m.menu_item_id
)
