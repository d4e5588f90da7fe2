WITH so_far AS (
    SELECT hk_concentration, year_month,
           date_diff('month', min(transfer_date), (SELECT max(batch_date) FROM monthly_updates))::INTEGER AS age_months,
           count(transaction_id) AS txn_count
    FROM current_sales
    GROUP BY hk_concentration, year_month
)
SELECT *, txn_count / nullif(completeness, 0) AS expected_txn_count
FROM (SELECT *, (SELECT avg((lag_months <= age_months)::INTEGER) FROM new_sale_lags) AS completeness FROM so_far)
WHERE age_months BETWEEN 1 AND 12
