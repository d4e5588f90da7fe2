WITH selected(selection, period, period_label) AS (
    VALUES ('default', 'P0_baseline', 'P0 Baseline (2017-2020)'),
           ('other', 'P1_lotr_only', 'P1 LOTR Only (Jul-Jan 2021)'),
           ('other', 'P1P2_overlap', 'P1+P2 Overlap (Jan-Jul 2021)'),
           ('default', 'P2_bno_only', 'P2 BNO Only (Jul 2021-Dec 2022)'),
           ('other', 'P3_post_wave', 'P3 Post-wave (2023+)')
),
unfiltered AS (
    SELECT 'uplift_with_coordinates' AS panel, u.*, latitude, longitude, town
    FROM uplift_table AS u JOIN listings USING (postcode_district)
    WHERE u.hk_concentration <> 'none'
    UNION ALL BY NAME
    SELECT 'top_uplift' AS panel, postcode_district, county, hk_concentration, price_uplift_pct, volume_change_pct,
           (row_number() OVER (ORDER BY price_uplift_pct DESC, postcode_district, county))::INTEGER AS uplift_rank
    FROM uplift_table
    QUALIFY uplift_rank <= 15
),
panels AS (
    SELECT unnest(['default', 'other']) AS selection, * FROM unfiltered
    UNION ALL BY NAME
    SELECT 'premium_table' AS panel, * FROM comparison_table JOIN selected USING (period)
    UNION ALL BY NAME
    SELECT 'default' AS selection, 'price_timeline' AS panel, postcode_district, county, year_month, period,
           median_price
    FROM monthly_table
    WHERE hk_concentration = 'high'
    QUALIFY dense_rank() OVER (ORDER BY postcode_district) <= 6
)
SELECT selection, panel, postcode_district, county, hk_concentration, year_month, period, period_label, median_price,
       hk_median_price, national_median_price, premium_pct, uplift_rank, price_uplift_pct, volume_change_pct,
       baseline_txn_volume, town, latitude, longitude
FROM panels
