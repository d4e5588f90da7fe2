WITH changes AS (
    SELECT * FROM batch_winners
    WHERE origin = 'tables'
    WINDOW earlier AS (PARTITION BY transaction_id ORDER BY batch_date NULLS FIRST)
    QUALIFY CASE record_status
        WHEN 'A' THEN greatness IS DISTINCT FROM lag(greatness) OVER earlier
        ELSE lag(record_status) OVER earlier = 'A' END
)
SELECT transaction_id, (count(*) FILTER (record_status = 'A') OVER in_order)::INTEGER AS version_no,
       price, transfer_date, postcode, property_type, old_new, duration, paon, saon, street, locality, town_city,
       district, county, ppd_type, batch_date AS valid_from, lead(batch_date) OVER in_order AS valid_to,
       CASE lead(record_status) OVER in_order WHEN 'A' THEN 'replaced' WHEN 'D' THEN 'deleted' END AS end_reason
FROM changes
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY batch_date NULLS FIRST)
QUALIFY record_status = 'A'
