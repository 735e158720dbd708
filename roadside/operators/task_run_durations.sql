-- Durations and waits of finished runs per task.
WITH r AS (
  SELECT name,
         date_diff('microsecond', query_start_time, completed_time) / 1e6 AS d,
         date_diff('microsecond', scheduled_time, query_start_time) / 1e6 AS w
  FROM task_history
  WHERE state IN ('SUCCEEDED', 'FAILED') AND query_start_time IS NOT NULL AND completed_time IS NOT NULL
)
SELECT name, count(*) AS runs, avg(d) AS avg_seconds, max(d) AS max_seconds,
       quantile_disc(d, 0.5) AS median_seconds, avg(w) AS avg_wait_seconds
FROM r GROUP BY 1
