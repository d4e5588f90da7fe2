SELECT (row_number() OVER (ORDER BY price_uplift_pct DESC, postcode_district, county))::INTEGER AS uplift_rank,
       postcode_district, county, hk_concentration, price_uplift_pct, volume_change_pct
FROM uplift_table
QUALIFY uplift_rank <= 15
