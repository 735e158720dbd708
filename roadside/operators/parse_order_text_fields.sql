-- Typed header text fields, with the source columns that do not parse.
WITH t AS (
  SELECT order_id, year,
    regexp_replace(order_tax_amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS tax,
    regexp_replace(order_discount_amount, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS disc,
    regexp_replace(served_ts, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS served
  FROM order_header
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(tax, '[+-]?[0-9]+(\.[0-9]{1,4})?') THEN try_cast(tax AS DECIMAL(38,4)) END AS tax_v,
    CASE WHEN regexp_full_match(disc, '[+-]?[0-9]+(\.[0-9]{1,4})?') THEN try_cast(disc AS DECIMAL(38,4)) END AS disc_v,
    CASE WHEN regexp_full_match(served, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_cast(served AS TIMESTAMP) END AS served_v
  FROM t
)
SELECT order_id, year, tax_v AS tax_amount, disc_v AS discount_amount, served_v AS served_at,
  nullif(concat_ws(',',
    CASE WHEN coalesce(tax, '') <> '' AND tax_v IS NULL THEN 'order_tax_amount' END,
    CASE WHEN coalesce(disc, '') <> '' AND disc_v IS NULL THEN 'order_discount_amount' END,
    CASE WHEN coalesce(served, '') <> '' AND served_v IS NULL THEN 'served_ts' END), '') AS bad_fields
FROM p
