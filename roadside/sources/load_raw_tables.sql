-- Rows the initial load appends per raw table: order tables for 2021-2023.
SELECT 'country' AS table_name, count(*) AS rows_loaded FROM country
UNION ALL SELECT 'franchise', count(*) FROM franchise
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'menu', count(*) FROM menu
UNION ALL SELECT 'truck', count(*) FROM truck
UNION ALL SELECT 'order_header', count(*) FROM order_header WHERE year IN (2021, 2022, 2023)
UNION ALL SELECT 'order_detail', count(*) FROM order_detail WHERE year IN (2021, 2022, 2023)
UNION ALL SELECT 'customer_loyalty', count(*) FROM customer_loyalty
