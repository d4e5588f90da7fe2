WITH kept AS (SELECT * FROM sales QUALIFY (rank() OVER (ORDER BY price) - 1) * 1000 < 995 * count(*) OVER ())
SELECT transaction_id, price, transfer_date, postcode_district, county, max(price) OVER () AS price_cap
FROM kept
