-- Daily outcome counts, retries and failure rate per task.
WITH c AS (
  SELECT CAST(scheduled_time AS DATE) AS run_date, name,
         count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
         count(*) FILTER (WHERE state = 'FAILED') AS failed,
         count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
         count(*) FILTER (WHERE attempt_number > 1) AS retries
  FROM task_history WHERE state <> 'SCHEDULED' GROUP BY 1, 2
)
SELECT *, CASE WHEN succeeded + failed > 0 THEN failed / (succeeded + failed) END AS failure_rate FROM c
