-- One row per run of the task chain: span, size and overall outcome.
WITH last_attempt AS (
  SELECT graph_run_id, bool_or(final_state = 'FAILED') AS failed FROM (
    SELECT graph_run_id, name, arg_max(state, attempt_number * 1e12 + task_run_id) AS final_state
    FROM task_history GROUP BY 1, 2) GROUP BY 1
),
s AS (
  SELECT graph_run_id, min(scheduled_time) AS scheduled_time, max(completed_time) AS max_done,
         count(*) FILTER (WHERE completed_time IS NULL) AS open_, count(*) AS task_runs,
         bool_and(state = 'SCHEDULED') AS all_scheduled
  FROM task_history GROUP BY 1
),
j AS (
  SELECT s.*, CASE WHEN all_scheduled THEN 'SCHEDULED' WHEN open_ > 0 THEN 'EXECUTING'
                   WHEN l.failed THEN 'FAILED' ELSE 'SUCCEEDED' END AS state
  FROM s JOIN last_attempt l USING (graph_run_id)
)
SELECT graph_run_id, scheduled_time, CASE WHEN open_ = 0 THEN max_done END AS completed_time,
       task_runs, state, state IN ('FAILED', 'SUCCEEDED') AS is_complete
FROM j
