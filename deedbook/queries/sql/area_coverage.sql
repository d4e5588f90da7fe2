WITH listed AS (
    SELECT postcode_district, list(county) AS counties,
           coalesce(min(hk_concentration) FILTER (hk_concentration IN ('high', 'medium')), 'none') AS tier
    FROM listings
    WHERE postcode_district IS NOT NULL
    GROUP BY postcode_district
)
SELECT postcode_district, tier AS hk_concentration, count(price) AS sale_count,
       min(transfer_date) AS first_sale, max(transfer_date) AS last_sale,
       count(county) FILTER (NOT list_contains(counties, county)) AS other_county_sales
FROM listed LEFT JOIN sales USING (postcode_district)
GROUP BY postcode_district, tier
