WITH capped AS (
    SELECT * FROM tagged_sales
    WHERE origin = 'files' AND stage = 'current'
    QUALIFY (rank() OVER (ORDER BY price) - 1) * 1000 < 995 * count(*) OVER ()
)
SELECT postcode_district, county, year_month, hk_concentration, is_hk_community, period,
       median(price) AS median_price, count(transaction_id) AS txn_count
FROM capped
GROUP BY ALL
