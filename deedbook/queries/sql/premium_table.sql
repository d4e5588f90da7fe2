SELECT period, period_label, * EXCLUDE (period, period_label)
FROM comparison_table
JOIN (VALUES ('P0_baseline', 'P0 Baseline (2017-2020)'), ('P2_bno_only', 'P2 BNO Only (Jul 2021-Dec 2022)'))
    AS selected(period, period_label) USING (period)
