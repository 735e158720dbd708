-- Each daily precipitation total in millimetres at 4 places.
SELECT postal_code, country, date_valid_std, tot_precipitation_in,
       CAST(round(tot_precipitation_in * 25.4, 4) AS DECIMAL(35,4)) AS millimeters
FROM history_day
