-- Runs scheduled in the day before the latest scheduled time, newest 100.
WITH a AS (SELECT max(scheduled_time) AS as_of FROM task_history)
SELECT t.* FROM task_history t, a
WHERE t.scheduled_time BETWEEN a.as_of - INTERVAL 1 DAY AND a.as_of
ORDER BY t.scheduled_time DESC, t.task_run_id DESC LIMIT 100
