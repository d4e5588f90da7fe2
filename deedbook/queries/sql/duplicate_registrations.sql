SELECT postcode, paon, saon, transfer_date, price, list_sort(list_distinct(list(transaction_id))) AS transaction_ids,
       count(DISTINCT transaction_id) AS id_count, count(*) AS record_count
FROM home_sales
GROUP BY postcode, paon, saon, transfer_date, price
HAVING id_count >= 2
