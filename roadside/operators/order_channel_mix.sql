-- Monthly order count and value per ordering channel and currency.
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, order_channel, order_currency,
       count(*) AS orders, CAST(sum(order_total) AS DECIMAL(38,4)) AS order_total_sum,
       avg(CAST(order_total AS DOUBLE)) AS avg_order_total
FROM (SELECT DISTINCT * FROM order_header) GROUP BY 1, 2, 3
