-- The ten slowest finished statements of each user.
SELECT user_name, CAST(rank AS INTEGER) AS rank, query_id, query_type, total_elapsed_time, start_time,
       substring(query_text, 1, 200) AS query_text_prefix
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY total_elapsed_time DESC, query_id ASC) AS rank
  FROM query_history WHERE total_elapsed_time IS NOT NULL
) WHERE rank <= 10
