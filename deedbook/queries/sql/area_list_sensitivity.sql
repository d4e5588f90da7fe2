WITH tiers AS (
    SELECT file_name, postcode_district, min(hk_concentration) AS tier
    FROM (SELECT file_name, hk_concentration, unnest(postcodes) AS postcode_district FROM proposed_areas)
    WHERE hk_concentration IN ('high', 'medium')
    GROUP BY ALL
)
SELECT file_name, coalesce(tier, 'none') AS hk_concentration, count(*) AS sale_count,
       median(baseline_price) AS baseline_median_price, median(bno_price) AS bno_median_price,
       (median(bno_price) / median(baseline_price) - 1) * 100 AS price_uplift_pct
FROM (FROM span_sales, (SELECT DISTINCT file_name FROM proposed_areas))
LEFT JOIN tiers USING (file_name, postcode_district)
GROUP BY file_name, tier
HAVING price_uplift_pct IS NOT NULL
