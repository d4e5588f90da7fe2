WITH held AS (
    SELECT * FROM sales JOIN study_windows ON transfer_date BETWEEN start_date AND coalesce(end_date, 'infinity')
)
SELECT window_name, postcode_district, hk_concentration, median(price) AS median_price,
       count(transaction_id) AS txn_volume, national_median_price,
       (median(price) / national_median_price - 1) * 100 AS premium_pct
FROM held JOIN (SELECT window_name, median(price) AS national_median_price FROM held GROUP BY ALL) USING (window_name)
GROUP BY window_name, postcode_district, hk_concentration, national_median_price
