SELECT postcode_district, county, year_month, period, median_price,
       (dense_rank() OVER (PARTITION BY postcode_district ORDER BY year_month))::INTEGER AS month_no
FROM monthly_table
WHERE hk_concentration = 'high'
QUALIFY dense_rank() OVER (ORDER BY postcode_district) <= 6
