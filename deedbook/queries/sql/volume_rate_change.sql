SELECT postcode_district, hk_concentration,
       count(baseline_price) / 1277 AS baseline_per_day, count(bno_price) / 530 AS bno_per_day,
       (bno_per_day / nullif(baseline_per_day, 0) - 1) * 100 AS rate_change_pct,
       (sum(bno_per_day) OVER () / nullif(sum(baseline_per_day) OVER (), 0) - 1) * 100 AS national_rate_change_pct
FROM span_sales
WHERE transaction_id IS NOT NULL
GROUP BY postcode_district, hk_concentration
