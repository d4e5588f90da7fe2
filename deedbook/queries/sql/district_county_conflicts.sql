SELECT postcode_district, county, count(*) AS sale_count, count(*) / sum(count(*)) OVER whole AS share,
       min(transfer_date) AS first_sale, max(transfer_date) AS last_sale,
       row_number() OVER (whole ORDER BY count(*) DESC, county NULLS LAST) = 1 AS is_main,
       county IS NOT NULL AND bool_or(period = 'P0_baseline') AND bool_or(period = 'P2_bno_only') AS in_uplift
FROM sales
GROUP BY postcode_district, county
WINDOW whole AS (PARTITION BY postcode_district)
QUALIFY count(*) OVER whole >= 2
