-- Statements started in the hour before the latest start, newest 100.
WITH a AS (SELECT max(start_time) AS as_of FROM query_history)
SELECT q.* FROM query_history q, a
WHERE q.start_time BETWEEN a.as_of - INTERVAL 1 HOUR AND a.as_of
ORDER BY q.start_time DESC, q.query_id DESC LIMIT 100
