-- Weather per date, city and country averaged over the city's postal codes.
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
