WITH judged AS (
    SELECT batch_date,
           CASE WHEN record_status = 'D' THEN 1
                WHEN record_status IS DISTINCT FROM 'A' THEN 2
                WHEN coalesce(price, 0) <= 0 THEN 3
                WHEN postcode IS NULL THEN 4
                WHEN day IS NULL THEN 5
                WHEN day < '2017-01-01' THEN 6
                ELSE 7 END AS outcome
    FROM monthly_updates LEFT JOIN valid_dates USING (transfer_date)
)
SELECT batch_date, count(*) AS record_count,
       count(*) FILTER (outcome = 1) AS deletions, count(*) FILTER (outcome = 2) AS other_status,
       count(*) FILTER (outcome = 3) AS bad_price, count(*) FILTER (outcome = 4) AS no_postcode,
       count(*) FILTER (outcome = 5) AS bad_date, count(*) FILTER (outcome = 6) AS too_early,
       count(*) FILTER (outcome = 7) AS accepted
FROM judged
GROUP BY ALL
