WITH cells AS (
    SELECT postcode_district, count(baseline_price) AS weight, median(baseline_price) AS before,
           median(bno_price) AS after
    FROM span_sales
    GROUP BY postcode_district, property_type
    HAVING before IS NOT NULL AND after IS NOT NULL
)
SELECT postcode_district, hk_concentration, count(*)::INTEGER AS cell_count,
       (sum(weight * after) / sum(weight * before) - 1) * 100 AS adjusted_uplift_pct, price_uplift_pct AS raw_uplift_pct
FROM cells JOIN district_uplifts USING (postcode_district)
GROUP BY ALL
