-- Statements grouped by text shape with literals removed.
WITH f AS (
  SELECT *, upper(trim(regexp_replace(
           regexp_replace(
             regexp_replace(query_text, '''(?:[^'']|'''')*''', '?', 'g'),
             '(^|[^\p{L}\p{Nd}_])[0-9]+', '\1?', 'g'),
           '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS fingerprint
  FROM query_history
)
SELECT fingerprint, count(*) AS statements, CAST(coalesce(sum(total_elapsed_time), 0) AS BIGINT) AS total_elapsed_ms,
       count(*) FILTER (WHERE execution_status = 'FAIL') AS failed, min(start_time) AS first_seen
FROM f GROUP BY 1
