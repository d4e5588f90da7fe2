WITH RECURSIVE paths AS (
    SELECT postcode_district, year, median(price) / national_median AS level
    FROM sales JOIN (SELECT year, median(price) AS national_median FROM sales GROUP BY ALL) USING (year)
    GROUP BY postcode_district, year, national_median
    HAVING count(*) >= 3
    QUALIFY count(*) OVER (PARTITION BY postcode_district) >= 6
),
partners AS (
    SELECT a.postcode_district, b.postcode_district AS partner_district, corr(a.level, b.level) AS correlation
    FROM paths AS a JOIN paths AS b ON a.year = b.year AND a.postcode_district <> b.postcode_district
    GROUP BY a.postcode_district, b.postcode_district
    HAVING count(*) >= 6 AND count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1 AND correlation > 1e-12
    QUALIFY row_number() OVER (
        PARTITION BY a.postcode_district ORDER BY round(correlation, 12) DESC, b.postcode_district) = 1
),
links AS (
    SELECT postcode_district AS here, partner_district AS there FROM partners
    UNION SELECT partner_district, postcode_district FROM partners
),
reachable AS (
    SELECT postcode_district, postcode_district AS here FROM paths
    UNION SELECT postcode_district, there FROM reachable JOIN links USING (here)
)
SELECT postcode_district, partner_district, correlation, min(here) AS group_id, count(*) AS group_size
FROM reachable LEFT JOIN partners USING (postcode_district)
GROUP BY ALL
