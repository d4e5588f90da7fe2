SELECT own.postcode_district, own.hk_concentration,
       (row_number() OVER (
           PARTITION BY own.postcode_district
           ORDER BY abs(own.baseline_median - other.baseline_median), other.postcode_district))::INTEGER AS match_rank,
       other.postcode_district AS control_district, abs(own.baseline_median - other.baseline_median) AS price_gap,
       own.price_uplift_pct, other.price_uplift_pct AS control_uplift_pct
FROM district_uplifts AS own, district_uplifts AS other
WHERE own.hk_concentration <> 'none' AND other.hk_concentration = 'none'
  AND own.fewest_sales >= 5 AND other.fewest_sales >= 5
QUALIFY match_rank <= 5
