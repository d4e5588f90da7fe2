SELECT hk_concentration, property_type, old_new, duration,
       count(baseline_price) AS baseline_sale_count, median(baseline_price) AS baseline_median_price,
       count(bno_price) AS bno_sale_count, median(bno_price) AS bno_median_price,
       (median(bno_price) / median(baseline_price) - 1) * 100 AS price_uplift_pct
FROM span_sales
GROUP BY ALL
