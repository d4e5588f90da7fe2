SELECT line_id, file_path, line_text, transaction_id,
       CASE WHEN len(fields) < 16 THEN 'short_line'
            WHEN record_status IS DISTINCT FROM 'A' THEN 'status'
            WHEN coalesce(price, 0) <= 0 THEN 'price'
            WHEN postcode IS NULL THEN 'postcode'
            WHEN day IS NULL THEN 'date'
            WHEN day < '2017-01-01' THEN 'too_early' END AS reason
FROM split_lines JOIN landed_records USING (line_id, file_path) LEFT JOIN valid_dates USING (transfer_date)
WHERE reason IS NOT NULL
