SELECT 'price_by_postcode_period' AS table_name, count(*) AS row_count, sum(median_price) AS median_total,
       sum(txn_volume)::BIGINT AS volume_total
FROM period_table
UNION ALL SELECT 'price_monthly_timeseries', count(*), sum(median_price), sum(txn_count)::BIGINT FROM monthly_table
UNION ALL SELECT 'uplift_summary', count(*), sum(bno_median_price), sum(bno_txn_volume)::BIGINT FROM uplift_table
UNION ALL SELECT 'hk_vs_national_comparison', count(*), sum(hk_median_price), NULL FROM comparison_table
