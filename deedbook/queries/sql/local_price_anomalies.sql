SELECT transaction_id, postcode_district, transfer_date, price, ppd_type, median_price,
       price / median_price AS price_ratio, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM sales
JOIN (SELECT postcode_district, year, median(price) AS median_price FROM sales GROUP BY ALL HAVING count(*) >= 10)
    USING (postcode_district, year)
WHERE price > 5 * median_price OR price::BIGINT * 5 < median_price
