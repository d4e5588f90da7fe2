SELECT * EXCLUDE (origin, greatness)
FROM ranked_records
WHERE origin = 'tables' AND transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D')
QUALIFY record_status <> 'D' AND row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY batch_date DESC NULLS LAST, list_position(['D', 'C', 'A'], record_status), greatness DESC) = 1
UNION ALL
SELECT * EXCLUDE (origin, greatness) FROM anonymous_additions WHERE origin = 'tables'
