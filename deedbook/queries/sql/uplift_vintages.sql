WITH vintages AS (SELECT DISTINCT batch_date AS vintage FROM monthly_updates),
in_force AS (
    SELECT vintage, transaction_id, batch_date, greatness
    FROM vintages JOIN batch_winners ON batch_date IS NULL OR batch_date <= vintage
    WHERE origin = 'tables'
    QUALIFY row_number() OVER (PARTITION BY vintage, transaction_id ORDER BY batch_date DESC NULLS LAST) = 1
),
ever_published AS (
    SELECT transaction_id, batch_date, greatness, hk_concentration,
           CASE WHEN period = 'P0_baseline' THEN price END AS baseline_price,
           CASE WHEN period = 'P2_bno_only' THEN price END AS bno_price
    FROM (FROM sales UNION ALL FROM arrived_sales)
    WHERE period IN ('P0_baseline', 'P2_bno_only')
),
counted AS (
    SELECT DISTINCT vintage, p.*
    FROM ever_published AS p JOIN in_force AS f USING (transaction_id, greatness)
    WHERE p.batch_date IS NOT DISTINCT FROM f.batch_date
    UNION ALL
    SELECT vintage, p.*
    FROM ever_published AS p JOIN vintages ON batch_date IS NULL OR batch_date <= vintage
    WHERE transaction_id IS NULL
)
SELECT vintage AS batch_date, hk_concentration,
       median(baseline_price) AS baseline_median_price, count(baseline_price) AS baseline_sale_count,
       median(bno_price) AS bno_median_price, count(bno_price) AS bno_sale_count,
       (median(bno_price) / median(baseline_price) - 1) * 100 AS price_uplift_pct
FROM counted
GROUP BY vintage, hk_concentration
