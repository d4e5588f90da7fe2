SELECT postcode_district, hk_concentration,
       median(price) FILTER (period = 'P0_baseline') AS baseline_median,
       median(price) FILTER (period = 'P1_lotr_only') AS lotr_median,
       median(price) FILTER (period = 'P1P2_overlap') AS overlap_median,
       median(price) FILTER (period = 'P2_bno_only') AS bno_median,
       median(price) FILTER (period = 'P3_post_wave') AS post_median,
       (lotr_median / baseline_median - 1) * 100 AS lotr_change_pct,
       (overlap_median / lotr_median - 1) * 100 AS overlap_change_pct,
       (bno_median / overlap_median - 1) * 100 AS bno_change_pct,
       (post_median / bno_median - 1) * 100 AS post_change_pct
FROM sales
GROUP BY postcode_district, hk_concentration
