SELECT * EXCLUDE (origin, stage) FROM period_tables WHERE origin = 'tables' AND stage = 'current'
