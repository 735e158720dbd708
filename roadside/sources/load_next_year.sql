-- Rows appended by loading delivery year 2024 after the initial load.
SELECT 'order_header' AS table_name, count(*) AS rows_loaded FROM order_header WHERE year = 2024
UNION ALL SELECT 'order_detail', count(*) FROM order_detail WHERE year = 2024
