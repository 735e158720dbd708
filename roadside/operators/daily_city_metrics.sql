-- Daily city sales left-joined to the city's averaged weather.
WITH lines AS (SELECT DISTINCT * FROM (SELECT h.order_id, h.truck_id, h.order_ts, CAST(h.order_ts AS DATE) AS order_ts_date,
         d.order_detail_id, d.line_number, m.truck_brand_name, m.menu_type, t.primary_city,
         t.region, t.country, t.franchise_flag, t.franchise_id,
         f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
         h.location_id, d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price, d.price,
         h.order_amount, h.order_tax_amount, h.order_discount_amount, h.order_total
  FROM order_detail d
  JOIN order_header h ON d.order_id = h.order_id
  JOIN truck t ON h.truck_id = t.truck_id
  JOIN franchise f ON t.franchise_id = f.franchise_id
  JOIN locations l ON h.location_id = l.location_id
  JOIN menu m ON d.menu_item_id = m.menu_item_id)),
sales AS (
  SELECT order_ts_date AS date, primary_city AS city_name, country AS country_desc,
         CAST(coalesce(sum(price), 0) AS DECIMAL(38,4)) AS daily_sales
  FROM lines GROUP BY ALL
),
weather AS (
  SELECT hd.date_valid_std AS date, hd.city_name, c.country AS country_desc,
         CAST(sign(sum(hd.avg_temperature_air_2m_f)) * ((2 * abs(CAST(sum(hd.avg_temperature_air_2m_f) * 10000 AS BIGINT)) + 100 * count(hd.avg_temperature_air_2m_f)) // (200 * nullif(count(hd.avg_temperature_air_2m_f), 0))) / 100.0 AS DECIMAL(18,2)) AS avg_temperature_fahrenheit,
         CAST(sign(CAST(sum(hd.avg_temperature_air_2m_f) * 10 AS BIGINT) - 320 * count(hd.avg_temperature_air_2m_f))
              * ((2 * abs((CAST(sum(hd.avg_temperature_air_2m_f) * 10 AS BIGINT) - 320 * count(hd.avg_temperature_air_2m_f)) * 100)
                  + 18 * count(hd.avg_temperature_air_2m_f))
                 // (36 * nullif(count(hd.avg_temperature_air_2m_f), 0))) / 100.0 AS DECIMAL(18,2)) AS avg_temperature_celsius,
         CAST(sign(sum(hd.tot_precipitation_in)) * ((2 * abs(CAST(sum(hd.tot_precipitation_in) * 10000 AS BIGINT)) + 100 * count(hd.tot_precipitation_in)) // (200 * nullif(count(hd.tot_precipitation_in), 0))) / 100.0 AS DECIMAL(18,2)) AS avg_precipitation_inches,
         CAST(sign(sum((hd.tot_precipitation_in * 25.4))) * ((2 * abs(CAST(sum((hd.tot_precipitation_in * 25.4)) * 10000 AS BIGINT)) + 100 * count((hd.tot_precipitation_in * 25.4))) // (200 * nullif(count((hd.tot_precipitation_in * 25.4)), 0))) / 100.0 AS DECIMAL(18,2)) AS avg_precipitation_millimeters,
         CAST(max(hd.max_wind_speed_100m_mph) AS DECIMAL(18,2)) AS max_wind_speed_100m_mph
  FROM history_day hd
  JOIN postal_codes pc ON hd.postal_code = pc.postal_code AND hd.country = pc.country
  JOIN country c ON hd.country = c.iso_country AND hd.city_name = c.city
  GROUP BY 1, 2, 3
)
SELECT s.date, s.city_name, s.country_desc, s.daily_sales,
       w.avg_temperature_fahrenheit, w.avg_temperature_celsius, w.avg_precipitation_inches,
       w.avg_precipitation_millimeters, w.max_wind_speed_100m_mph
FROM sales s LEFT JOIN weather w
  ON s.date = w.date AND s.city_name = w.city_name AND s.country_desc = w.country_desc
