WITH observed AS (
    SELECT postcode_district, date_trunc('month', transfer_date) AS month, count(*) AS n, median(price) AS price
    FROM sales
    GROUP BY 1, 2
),
months AS (
    SELECT postcode_district, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM observed
    GROUP BY postcode_district
)
SELECT m.postcode_district, strftime(m.month, '%Y-%m') AS year_month, coalesce(now.n, 0) AS sale_count,
       now.price AS median_price,
       last_value(now.price IGNORE NULLS) OVER (PARTITION BY m.postcode_district ORDER BY m.month) AS filled_price,
       (now.price / earlier.price - 1) * 100 AS yoy_pct
FROM months AS m
LEFT JOIN observed AS now USING (postcode_district, month)
LEFT JOIN observed AS earlier
    ON earlier.postcode_district = m.postcode_district AND earlier.month = m.month - INTERVAL 1 YEAR
