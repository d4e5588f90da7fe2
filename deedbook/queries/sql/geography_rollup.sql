SELECT CASE grouping(county, district, postcode_district)
           WHEN 0 THEN 'postcode_district' WHEN 1 THEN 'authority' WHEN 3 THEN 'county' ELSE 'nation' END AS geo_level,
       period, county, district, postcode_district,
       median(price) AS median_price, count(transaction_id) AS txn_volume, sum(price)::BIGINT AS total_value
FROM sales
GROUP BY period, ROLLUP (county, district, postcode_district)
