SELECT *, row_count > 0 AS has_data, EXISTS (FROM monthly_table) AS dashboard_ready
FROM (
    SELECT 'price_by_postcode_period' AS table_name, count(*) AS row_count, 8 AS column_count FROM period_table
    UNION ALL SELECT 'price_monthly_timeseries', count(*), 8 FROM monthly_table
    UNION ALL SELECT 'uplift_summary', 0, 9
    UNION ALL SELECT 'hk_vs_national_comparison', 0, 5
)
