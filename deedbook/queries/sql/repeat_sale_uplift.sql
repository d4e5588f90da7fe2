WITH last_before AS (
    SELECT * FROM home_sales WHERE period = 'P0_baseline'
    QUALIFY row_number() OVER (PARTITION BY postcode, paon, saon ORDER BY transfer_date DESC, price DESC) = 1
),
first_after AS (
    SELECT * FROM home_sales WHERE period = 'P2_bno_only'
    QUALIFY row_number() OVER (PARTITION BY postcode, paon, saon ORDER BY transfer_date, price DESC) = 1
)
SELECT a.postcode_district, a.hk_concentration, count(*) AS home_count,
       median((b.price / a.price - 1) * 100) AS median_gain_pct,
       median(b.transfer_date - a.transfer_date) AS median_holding_days
FROM last_before AS a JOIN first_after AS b USING (postcode, paon, saon)
GROUP BY ALL
