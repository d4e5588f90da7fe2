WITH peers AS (
    SELECT county, period, count(*) AS n, median(price) AS peer_median_price
    FROM sales
    WHERE NOT is_hk_community
    GROUP BY ALL
)
SELECT postcode_district, county, period, hk_concentration, median_price, coalesce(n, 0) AS peer_sale_count,
       peer_median_price, (median_price / peer_median_price - 1) * 100 AS premium_pct
FROM period_table LEFT JOIN peers USING (county, period)
WHERE is_hk_community AND county IS NOT NULL
