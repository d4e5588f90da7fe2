WITH remaining AS (
    SELECT * FROM span_sales JOIN study_windows ON transfer_date < start_date OR transfer_date > end_date
),
in_full AS (
    SELECT hk_concentration, (median(bno_price) / median(baseline_price) - 1) * 100 AS full_uplift_pct
    FROM span_sales
    GROUP BY ALL
)
SELECT window_name, hk_concentration, count(baseline_price) AS baseline_sale_count, count(bno_price) AS bno_sale_count,
       (median(bno_price) / median(baseline_price) - 1) * 100 AS price_uplift_pct, full_uplift_pct
FROM (SELECT DISTINCT window_name, hk_concentration FROM study_windows, sales)
LEFT JOIN remaining USING (window_name, hk_concentration)
LEFT JOIN in_full USING (hk_concentration)
GROUP BY window_name, hk_concentration, full_uplift_pct
