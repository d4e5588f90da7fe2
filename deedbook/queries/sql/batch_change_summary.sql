WITH steps AS (
    SELECT batch_date, record_status,
           coalesce(lag(record_status) OVER earlier = 'A', false) AS was_present,
           greatness = lag(greatness) OVER earlier AS is_same
    FROM batch_winners
    WHERE origin = 'tables'
    WINDOW earlier AS (PARTITION BY transaction_id ORDER BY batch_date NULLS FIRST)
),
batches AS (
    SELECT batch_date,
           count(*) FILTER (transaction_id IS NULL AND record_status = 'A') AS null_id_added,
           count(*) FILTER (record_status IS NULL OR record_status NOT IN ('A', 'D')) AS ignored_records
    FROM monthly_updates
    GROUP BY ALL
),
in_force AS (
    SELECT b.batch_date
    FROM batches AS b JOIN batch_winners AS w ON w.batch_date IS NULL OR w.batch_date <= b.batch_date
    WHERE origin = 'tables'
    QUALIFY record_status = 'A'
        AND row_number() OVER (PARTITION BY b.batch_date, transaction_id ORDER BY w.batch_date DESC NULLS LAST) = 1
    UNION ALL
    SELECT b.batch_date
    FROM batches AS b JOIN anonymous_additions AS a ON a.batch_date IS NULL OR a.batch_date <= b.batch_date
    WHERE origin = 'tables'
)
SELECT batch_date,
       count(*) FILTER (record_status = 'A' AND NOT was_present) AS inserted,
       count(*) FILTER (record_status = 'A' AND was_present AND NOT is_same) AS replaced,
       count(*) FILTER (record_status = 'A' AND is_same) AS unchanged,
       count(*) FILTER (record_status = 'D' AND was_present) AS deleted,
       count(*) FILTER (record_status = 'D' AND NOT was_present) AS orphan_deletes,
       null_id_added, ignored_records, coalesce(size, 0) AS register_rows
FROM batches
LEFT JOIN steps USING (batch_date)
LEFT JOIN (SELECT batch_date, count(*) AS size FROM in_force GROUP BY ALL) USING (batch_date)
GROUP BY batch_date, null_id_added, ignored_records, size
