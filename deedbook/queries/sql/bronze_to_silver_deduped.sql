WITH single AS (
    SELECT * FROM sales
    QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY transaction_id ORDER BY greatness DESC) = 1
)
SELECT transaction_id, price, transfer_date, postcode, postcode_district, property_type, old_new, duration, street,
       town_city, district, county, ppd_type, is_baseline, is_lotr_active, is_bno_active, is_post_wave, year
FROM single
QUALIFY (rank() OVER (ORDER BY price) - 1) * 1000 < 995 * count(*) OVER ()
