SELECT transaction_id, price, transfer_date, postcode, postcode_district, property_type, old_new, duration, street,
       town_city, district, county, ppd_type, is_baseline, is_lotr_active, is_bno_active, is_post_wave, year,
       hk_concentration, is_hk_community, period
FROM sales
