WITH ranked AS (
    SELECT *, count(*) OVER (span ORDER BY price) AS not_above, count(*) OVER span AS size
    FROM span_sales
    WINDOW span AS (PARTITION BY hk_concentration, period)
)
SELECT hk_concentration, decile::INTEGER AS decile, min(baseline_price) AS baseline_price, min(bno_price) AS bno_price,
       (min(bno_price) / min(baseline_price) - 1) * 100 AS price_uplift_pct
FROM ranked JOIN range(1, 10) AS deciles(decile) ON not_above * 10 >= decile * size
GROUP BY hk_concentration, decile
HAVING price_uplift_pct IS NOT NULL
