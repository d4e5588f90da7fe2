SELECT * FROM period_table
