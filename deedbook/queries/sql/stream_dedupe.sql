SELECT DISTINCT * EXCLUDE (batch_date) FROM monthly_updates
