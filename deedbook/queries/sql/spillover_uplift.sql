WITH homes AS (
    SELECT county, district
    FROM sales
    WHERE is_hk_community AND county IS NOT NULL AND district IS NOT NULL
    GROUP BY postcode_district, county, district
    QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY postcode_district) >= 0.1
),
placed AS (
    SELECT *, CASE WHEN is_hk_community THEN 'community'
                   WHEN EXISTS (FROM homes WHERE county = s.county AND district = s.district) THEN 'same_authority'
                   WHEN EXISTS (FROM homes WHERE county = s.county) THEN 'same_county'
                   ELSE 'elsewhere' END AS ring
    FROM span_sales AS s
)
SELECT ring, median(baseline_price) AS baseline_median_price, count(baseline_price) AS baseline_sale_count,
       median(bno_price) AS bno_median_price, count(bno_price) AS bno_sale_count,
       (median(bno_price) / median(baseline_price) - 1) * 100 AS price_uplift_pct
FROM placed
GROUP BY ring
