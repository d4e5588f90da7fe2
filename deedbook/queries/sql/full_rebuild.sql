SELECT * EXCLUDE (origin) FROM uplift_tables WHERE origin = 'files'
