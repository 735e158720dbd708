-- Each daily average temperature in Celsius, as a double.
SELECT postal_code, country, date_valid_std, avg_temperature_air_2m_f,
       (CAST(avg_temperature_air_2m_f AS DOUBLE) - 32) / 1.8 AS celsius
FROM history_day
