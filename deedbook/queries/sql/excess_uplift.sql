SELECT postcode_district, hk_concentration, price_uplift_pct, national_uplift_pct,
       price_uplift_pct - national_uplift_pct AS excess_points,
       (SELECT avg((other.price_uplift_pct < own.price_uplift_pct)::INTEGER)
        FROM district_uplifts AS other WHERE other.hk_concentration = 'none') AS share_of_others_below
FROM district_uplifts AS own,
     (SELECT (median(bno_price) / median(baseline_price) - 1) * 100 AS national_uplift_pct FROM span_sales)
WHERE hk_concentration <> 'none'
