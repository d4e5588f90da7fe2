WITH observations AS (
    SELECT postcode_district, hk_concentration, (year_month >= '2021-02')::INTEGER AS x,
           median(price) / national_median AS p, count(*) / all_sales AS v
    FROM sales
    JOIN (SELECT year_month, median(price) AS national_median, count(*) AS all_sales FROM sales GROUP BY ALL)
        USING (year_month)
    WHERE year_month <= '2022-12'
    GROUP BY postcode_district, hk_concentration, year_month, national_median, all_sales
)
SELECT postcode_district, hk_concentration, count(*)::INTEGER AS month_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT p) > 1 THEN corr(x, p) END AS price_correlation,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT v) > 1 THEN corr(x, v) END AS volume_correlation
FROM observations
GROUP BY ALL
HAVING count(*) >= 12
