SELECT year_month, hk_concentration, median(price) AS median_price, national_median_price,
       (median(price) / national_median_price - 1) * 100 AS premium_pct,
       count(*) AS sale_count, count(*) / all_sales AS volume_share
FROM sales
JOIN (SELECT year_month, median(price) AS national_median_price, count(*) AS all_sales FROM sales GROUP BY ALL)
    USING (year_month)
GROUP BY year_month, hk_concentration, national_median_price, all_sales
