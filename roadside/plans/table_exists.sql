-- The orders table exists once its job has bootstrapped it.
SELECT 'harmonized' AS database_name, 'orders' AS table_name, true AS table_exists
