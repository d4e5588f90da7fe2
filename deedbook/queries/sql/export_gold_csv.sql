SELECT * REPLACE (nullif(postcode_district, '') AS postcode_district, nullif(county, '') AS county) FROM monthly_table
