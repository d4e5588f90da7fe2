SELECT * EXCLUDE (origin, greatness) FROM registers WHERE origin = 'tables'
