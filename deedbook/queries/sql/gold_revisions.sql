WITH figures AS (
    SELECT stage, postcode_district, county, year_month, median(price) AS median_price, count(transaction_id) AS ids
    FROM clean_sales
    WHERE origin = 'tables' AND stage IN ('published', 'current')
    GROUP BY ALL
),
sides AS (
    SELECT postcode_district, county, year_month,
           max(median_price) FILTER (stage = 'published') AS old_median_price,
           max(median_price) FILTER (stage = 'current') AS new_median_price,
           max(ids) FILTER (stage = 'published') AS old_txn_count,
           max(ids) FILTER (stage = 'current') AS new_txn_count
    FROM figures
    GROUP BY ALL
)
SELECT postcode_district, county, year_month,
       CASE WHEN old_txn_count IS NULL THEN 'added' WHEN new_txn_count IS NULL THEN 'removed' ELSE 'revised' END
           AS change,
       old_median_price, new_median_price, old_txn_count, new_txn_count
FROM sides
WHERE old_median_price IS DISTINCT FROM new_median_price OR old_txn_count IS DISTINCT FROM new_txn_count
