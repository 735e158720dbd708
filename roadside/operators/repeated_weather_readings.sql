-- Postal-code days with two or more readings, and whether they agree.
WITH d AS (SELECT *, count(*) AS n FROM history_day GROUP BY ALL),
k AS (
  SELECT postal_code, country, date_valid_std, CAST(sum(n) AS BIGINT) AS readings,
         count(*) AS distinct_readings
  FROM d GROUP BY 1, 2, 3 HAVING sum(n) >= 2
),
p AS (SELECT postal_code, country, count(*) AS postal_code_listings FROM postal_codes GROUP BY 1, 2)
SELECT k.*, coalesce(p.postal_code_listings, 0) AS postal_code_listings
FROM k LEFT JOIN p ON k.postal_code = p.postal_code AND k.country = p.country
