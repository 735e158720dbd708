-- Scheduled runs with whole seconds until due, seen at the latest completion.
WITH a AS (SELECT max(completed_time) AS as_of FROM task_history)
SELECT CAST(date_diff('second', date_trunc('second', a.as_of), date_trunc('second', t.scheduled_time)) AS BIGINT) AS next_run,
       t.scheduled_time, t.name, t.state
FROM task_history t, a WHERE t.state = 'SCHEDULED'
