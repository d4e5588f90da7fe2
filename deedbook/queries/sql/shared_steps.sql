-- Steps that the other statements build on. Each statement runs with this text in front of it.
WITH RECURSIVE
split_lines AS (
    SELECT line_id, file_path, line_text,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM landed_lines
    WHERE regexp_matches(line_text, '\S')
),
landed_records AS (
    SELECT fields[1] AS transaction_id,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INTEGER) END AS price,
           fields[3] AS transfer_date, fields[4] AS postcode, fields[5] AS property_type, fields[6] AS old_new,
           fields[7] AS duration, fields[8] AS paon, fields[9] AS saon, fields[10] AS street,
           fields[11] AS locality, fields[12] AS town_city, fields[13] AS district, fields[14] AS county,
           fields[15] AS ppd_type, fields[16] AS record_status,
           line_id, file_path
    FROM split_lines
),
landed_history AS (
    SELECT * EXCLUDE (line_id, file_path) FROM landed_records WHERE file_path LIKE 'historical/%'
),
landed_monthly AS (
    SELECT * EXCLUDE (line_id, file_path), file_path[9:15] AS batch_month
    FROM landed_records
    WHERE regexp_full_match(file_path, 'monthly/\d{4}-\d\d/pp-\d{4}-\d\d\.csv')
),

-- The history and the updates, once from the tables and once from the landed files.
all_records AS (
    SELECT *, NULL::DATE AS batch_date, 'tables' AS origin FROM price_paid
    UNION ALL SELECT *, 'tables' FROM monthly_updates
    UNION ALL SELECT *, NULL, 'files' FROM landed_history
    UNION ALL SELECT * REPLACE ((batch_month || '-01')::DATE AS batch_month), 'files' FROM landed_monthly
),
-- Equal records share a greatness, and a greater record has a higher one.
ranked_records AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY transaction_id
        ORDER BY price NULLS FIRST, transfer_date NULLS FIRST, postcode NULLS FIRST, property_type NULLS FIRST,
                 old_new NULLS FIRST, duration NULLS FIRST, paon NULLS FIRST, saon NULLS FIRST, street NULLS FIRST,
                 locality NULLS FIRST, town_city NULLS FIRST, district NULLS FIRST, county NULLS FIRST,
                 ppd_type NULLS FIRST, record_status NULLS FIRST) AS greatness
    FROM all_records
),
batch_winners AS (
    SELECT * FROM ranked_records
    WHERE transaction_id IS NOT NULL AND record_status IN ('A', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY origin, transaction_id, batch_date ORDER BY record_status = 'D' DESC, greatness DESC) = 1
),
anonymous_additions AS (
    SELECT * FROM ranked_records WHERE transaction_id IS NULL AND record_status = 'A'
),
registers AS (
    SELECT * FROM batch_winners
    QUALIFY row_number() OVER (PARTITION BY origin, transaction_id ORDER BY batch_date DESC NULLS LAST) = 1
        AND record_status = 'A'
    UNION ALL SELECT * FROM anonymous_additions
),

-- Sales are cleaned at three stages: the raw history, its winners alone, and the current register.
staged_records AS (
    SELECT *, 'raw' AS stage FROM ranked_records WHERE batch_date IS NULL
    UNION ALL SELECT *, 'published' FROM batch_winners WHERE batch_date IS NULL
    UNION ALL SELECT *, 'published' FROM anonymous_additions WHERE batch_date IS NULL
    UNION ALL SELECT *, 'current' FROM registers
    UNION ALL SELECT *, 'arrived' FROM ranked_records WHERE batch_date IS NOT NULL
),
valid_dates AS (
    SELECT DISTINCT transfer_date, try_strptime(transfer_date, '%Y-%m-%d %H:%M')::DATE AS day
    FROM (SELECT transfer_date FROM all_records UNION SELECT transfer_date FROM landed_records)
    WHERE strftime(try_strptime(transfer_date, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = transfer_date
      AND length(transfer_date) = 16
),
listings AS (
    SELECT unnest(postcodes) AS postcode_district, * EXCLUDE (postcodes) FROM community_areas
),
clean_sales AS (
    SELECT * EXCLUDE (day) REPLACE (day AS transfer_date, trim(upper(postcode), ' ') AS postcode),
           split_part(trim(upper(postcode), ' '), ' ', 1) AS postcode_district,
           day <= '2020-06-30' AS is_baseline,
           day BETWEEN '2020-07-01' AND '2021-07-19' AS is_lotr_active,
           day BETWEEN '2021-01-31' AND '2022-12-31' AS is_bno_active,
           day >= '2023-01-01' AS is_post_wave,
           strftime(day, '%Y') AS year,
           strftime(day, '%Y-%m') AS year_month,
           CASE WHEN day < '2020-07-01' THEN 'P0_baseline'
                WHEN day < '2021-01-31' THEN 'P1_lotr_only'
                WHEN day < '2021-07-20' THEN 'P1P2_overlap'
                WHEN day < '2023-01-01' THEN 'P2_bno_only'
                ELSE 'P3_post_wave' END AS period
    FROM staged_records JOIN valid_dates USING (transfer_date)
    WHERE record_status = 'A' AND price > 0 AND postcode IS NOT NULL AND day >= '2017-01-01'
),
tiered_sales AS (
    SELECT *,
           CASE WHEN postcode_district IN (SELECT postcode_district FROM listings WHERE hk_concentration = 'high')
                THEN 'high'
                WHEN postcode_district IN (SELECT postcode_district FROM listings WHERE hk_concentration = 'medium')
                THEN 'medium'
                ELSE 'none' END AS hk_concentration
    FROM clean_sales
),
tagged_sales AS (SELECT *, hk_concentration <> 'none' AS is_hk_community FROM tiered_sales),
sales AS (SELECT * FROM tagged_sales WHERE origin = 'tables' AND stage = 'raw'),
current_sales AS (SELECT * FROM tagged_sales WHERE origin = 'tables' AND stage = 'current'),
arrived_sales AS (SELECT * FROM tagged_sales WHERE origin = 'tables' AND stage = 'arrived'),
span_sales AS (
    SELECT *,
           CASE WHEN period = 'P0_baseline' THEN price END AS baseline_price,
           CASE WHEN period = 'P2_bno_only' THEN price END AS bno_price
    FROM sales
    WHERE period IN ('P0_baseline', 'P2_bno_only')
),
home_sales AS (
    SELECT * REPLACE (trim(upper(paon), ' ') AS paon, coalesce(trim(upper(saon), ' '), '') AS saon)
    FROM sales
    WHERE postcode <> '' AND trim(sales.paon, ' ') <> ''
),
district_uplifts AS (
    SELECT postcode_district, hk_concentration,
           least(count(baseline_price), count(bno_price)) AS fewest_sales,
           median(baseline_price) AS baseline_median,
           (median(bno_price) / median(baseline_price) - 1) * 100 AS price_uplift_pct
    FROM span_sales
    GROUP BY ALL
    HAVING fewest_sales > 0
),
new_sale_lags AS (
    SELECT date_diff('month', transfer_date, batch_date)::INTEGER AS lag_months
    FROM arrived_sales ANTI JOIN price_paid USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, transfer_date) = 1
),

-- The gold tables of every origin and stage. Rounding by way of a decimal takes halves away from zero.
period_tables AS (
    SELECT origin, stage, postcode_district, county, period, hk_concentration, is_hk_community,
           median(price) AS median_price, count(transaction_id) AS txn_volume,
           round(avg(price)::DECIMAL(28, 8), 2)::DOUBLE AS avg_price
    FROM tagged_sales
    GROUP BY ALL
),
monthly_tables AS (
    SELECT origin, stage, postcode_district, county, year_month, hk_concentration, is_hk_community, period,
           median(price) AS median_price, count(transaction_id) AS txn_count
    FROM tagged_sales
    GROUP BY ALL
),
uplift_tables AS (
    SELECT origin, postcode_district, county, hk_concentration,
           a.median_price AS baseline_median_price, a.txn_volume AS baseline_txn_volume,
           b.median_price AS bno_median_price, b.txn_volume AS bno_txn_volume,
           round(((b.median_price - a.median_price) / a.median_price * 100)::DECIMAL(28, 8), 2)::DOUBLE
               AS price_uplift_pct,
           round(((b.txn_volume - a.txn_volume) / nullif(a.txn_volume, 0) * 100)::DECIMAL(28, 8), 2)::DOUBLE
               AS volume_change_pct
    FROM period_tables AS a JOIN period_tables AS b USING (origin, stage, postcode_district, county, hk_concentration)
    WHERE stage = 'raw' AND a.period = 'P0_baseline' AND b.period = 'P2_bno_only'
),
period_table AS (SELECT * EXCLUDE (origin, stage) FROM period_tables WHERE origin = 'tables' AND stage = 'raw'),
monthly_table AS (SELECT * EXCLUDE (origin, stage) FROM monthly_tables WHERE origin = 'tables' AND stage = 'raw'),
uplift_table AS (SELECT * EXCLUDE (origin) FROM uplift_tables WHERE origin = 'tables'),
comparison_table AS (
    SELECT period, hk_concentration, hk_median_price, national_median_price,
           round(((hk_median_price - national_median_price) / national_median_price * 100)::DECIMAL(28, 8), 2)::DOUBLE
               AS premium_pct
    FROM (SELECT period, hk_concentration, median(price) AS hk_median_price FROM sales GROUP BY ALL)
    JOIN (SELECT period, median(price) AS national_median_price FROM sales GROUP BY ALL) USING (period)
    WHERE hk_concentration <> 'none'
),

readable_documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body END::JSON AS content FROM area_documents
),
proposed_areas AS (
    SELECT file_name, version, generate_subscripts(areas, 1)::INTEGER AS area_no, unnest(areas, max_depth := 2)
    FROM (
        SELECT file_name, content ->> 'version' AS version,
               from_json(content -> 'areas', '[{"region": "VARCHAR", "county": "VARCHAR", "district": "VARCHAR",
                   "postcodes": ["VARCHAR"], "town": "VARCHAR", "hk_concentration": "VARCHAR", "notes": "VARCHAR",
                   "latitude": "DOUBLE", "longitude": "DOUBLE"}]') AS areas
        FROM readable_documents
    )
)
