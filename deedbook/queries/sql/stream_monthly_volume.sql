SELECT postcode_district, year_month, count(transaction_id) AS txn_count, sum(price)::BIGINT AS total_value,
       count(*) FILTER (date_diff('month', transfer_date, batch_date) > 6) AS late_records,
       max(batch_date) AS last_batch_date
FROM arrived_sales
GROUP BY ALL
