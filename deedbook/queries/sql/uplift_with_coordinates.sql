SELECT u.*, latitude, longitude, town
FROM uplift_table AS u JOIN listings USING (postcode_district)
WHERE u.hk_concentration <> 'none'
