SELECT * EXCLUDE (batch_date, origin, greatness),
       CASE WHEN transaction_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY transaction_id) END AS copies
FROM ranked_records
WHERE origin = 'tables' AND batch_date IS NULL
QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY transaction_id ORDER BY greatness DESC) = 1
