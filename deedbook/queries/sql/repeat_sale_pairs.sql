SELECT postcode, paon, saon, postcode_district, transfer_date AS first_date, max(price) AS first_price,
       lead(transfer_date) OVER home AS second_date, lead(max(price)) OVER home AS second_price,
       (second_date - first_date)::INTEGER AS holding_days, (second_price / first_price - 1) * 100 AS gain_pct
FROM home_sales
GROUP BY postcode, paon, saon, postcode_district, transfer_date
WINDOW home AS (PARTITION BY postcode, paon, saon ORDER BY transfer_date)
QUALIFY second_date IS NOT NULL
