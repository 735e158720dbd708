-- Order lines delivered in 2021, 2022 or 2023.
SELECT * FROM order_detail WHERE year IN (2021, 2022, 2023)
