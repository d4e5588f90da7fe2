WITH RECURSIVE passes AS (
    SELECT postcode_district, price, 0 AS pass, count(*) OVER (PARTITION BY postcode_district) AS sale_count FROM sales
    UNION ALL
    SELECT postcode_district, price, pass + 1, sale_count
    FROM (
        SELECT *, abs(ln(price) - avg(ln(price)) OVER own) > 3 * stddev_pop(ln(price)) OVER own + 1e-9 AS is_far
        FROM passes
        WINDOW own AS (PARTITION BY postcode_district)
    )
    QUALIFY NOT is_far AND bool_or(is_far) OVER (PARTITION BY postcode_district)
)
SELECT postcode_district, sale_count, count(*) AS kept_count, pass AS rounds,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM passes
GROUP BY postcode_district, sale_count, pass
QUALIFY pass = max(pass) OVER (PARTITION BY postcode_district)
