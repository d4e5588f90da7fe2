SELECT * FROM landed_monthly
