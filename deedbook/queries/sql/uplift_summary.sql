SELECT * FROM uplift_table
