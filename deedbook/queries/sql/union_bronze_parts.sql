SELECT * FROM price_paid UNION ALL BY NAME SELECT * FROM monthly_updates
