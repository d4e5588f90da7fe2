SELECT period, hk_concentration, median(price) AS hk_median_price, count(*) AS sale_count
FROM sales
WHERE is_hk_community
GROUP BY ALL
