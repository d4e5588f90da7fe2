SELECT * FROM comparison_table
