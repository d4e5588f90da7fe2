SELECT tier AS hk_concentration,
       (SELECT count(*) FROM community_areas AS a WHERE a.hk_concentration = tier) AS area_count,
       ARRAY(SELECT postcode_district FROM listings AS l
             WHERE l.hk_concentration = tier AND postcode_district IS NOT NULL ORDER BY 1) AS listed_districts,
       ARRAY(SELECT DISTINCT postcode_district FROM sales AS s
             WHERE s.hk_concentration = tier ORDER BY 1) AS districts_with_sales
FROM (VALUES ('high'), ('medium')) AS tiers(tier)
