SELECT transaction_id, price, transfer_date, postcode_district, property_type, county, year::INTEGER AS year,
       period, hk_concentration
FROM span_sales
WHERE is_hk_community
