WITH reached AS (
    SELECT CASE WHEN record_status IS DISTINCT FROM 'A' THEN 1
                WHEN coalesce(price, 0) <= 0 THEN 2
                WHEN postcode IS NULL THEN 3
                WHEN day IS NULL THEN 4
                WHEN day < '2017-01-01' THEN 5 END AS last_stage
    FROM price_paid LEFT JOIN valid_dates USING (transfer_date)
    UNION ALL
    SELECT CASE WHEN (rank() OVER (ORDER BY price) - 1) * 1000 < 995 * count(*) OVER () THEN 7 ELSE 6 END FROM sales
)
SELECT stage_no, stage,
       (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS rows_in,
       (SELECT count(*) FROM reached WHERE last_stage = stage_no) AS rows_dropped,
       (SELECT count(*) FROM reached WHERE last_stage > stage_no) AS rows_out
FROM (VALUES (1, 'status'), (2, 'price'), (3, 'postcode'), (4, 'date'), (5, 'too_early'), (6, 'outlier'))
    AS stages(stage_no, stage)
