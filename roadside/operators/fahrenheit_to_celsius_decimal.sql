-- Each daily average temperature in Celsius, exact and rounded to 4 places.
SELECT postal_code, country, date_valid_std, avg_temperature_air_2m_f,
       CAST(round((CAST(avg_temperature_air_2m_f AS DECIMAL(20,4)) - 32) * 5 / 9, 4) AS DECIMAL(35,4)) AS celsius
FROM history_day
