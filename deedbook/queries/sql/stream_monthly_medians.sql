SELECT * EXCLUDE (origin, stage) FROM monthly_tables WHERE origin = 'tables' AND stage = 'current'
