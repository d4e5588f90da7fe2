WITH stats AS (
    SELECT flag, hk_concentration, median(price) AS median_price, count(transaction_id) AS txn_volume
    FROM sales UNPIVOT (holds FOR flag IN (is_baseline, is_lotr_active, is_bno_active, is_post_wave))
    WHERE holds
    GROUP BY ALL
)
SELECT stats.*, (stats.median_price / base.median_price - 1) * 100 AS change_pct
FROM stats LEFT JOIN (FROM stats WHERE flag = 'is_baseline') AS base USING (hk_concentration)
