WITH kept AS (
    SELECT * FROM sales
    QUALIFY (rank() OVER (PARTITION BY county ORDER BY price) - 1) * 1000 < 995 * count(*) OVER (PARTITION BY county)
)
SELECT transaction_id, price, transfer_date, postcode_district, county,
       max(price) OVER (PARTITION BY county) AS price_cap
FROM kept
