-- At the default rank error the cap is the highest price.
SELECT transaction_id, price, transfer_date, postcode, postcode_district, property_type, old_new, duration, street,
       town_city, district, county, ppd_type, is_baseline, is_lotr_active, is_bno_active, is_post_wave, year
FROM clean_sales
WHERE origin = 'files' AND stage = 'raw'
