SELECT * FROM monthly_table
