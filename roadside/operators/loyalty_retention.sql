WITH monthly AS (
    SELECT customer_id, date_trunc('month', order_ts)::DATE AS month, sum(order_total) AS sales
    FROM (SELECT DISTINCT * FROM order_header)
    WHERE order_ts IS NOT NULL AND customer_id IN (SELECT customer_id FROM customer_loyalty)
    GROUP BY ALL
), first_months AS (
    SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM first_months GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(*) AS active_members, count(*)::DOUBLE / cohort_size AS retention,
       sum(sales)::DECIMAL(38, 4) AS sales
FROM monthly JOIN first_months USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
