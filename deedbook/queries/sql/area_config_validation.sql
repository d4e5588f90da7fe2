WITH entries AS (SELECT file_name, area_no, unnest(postcodes) AS entry FROM proposed_areas)
SELECT file_name, NULL::INTEGER AS area_no,
       CASE WHEN json_type(content) = 'OBJECT' THEN 'no_areas' ELSE 'unreadable' END AS problem
FROM readable_documents ANTI JOIN proposed_areas USING (file_name)
UNION SELECT file_name, area_no, 'bad_tier' FROM proposed_areas
WHERE hk_concentration IS NULL OR hk_concentration NOT IN ('high', 'medium')
UNION SELECT file_name, area_no, 'no_postcodes' FROM proposed_areas WHERE coalesce(len(postcodes), 0) = 0
UNION SELECT file_name, area_no, 'bad_coordinates' FROM proposed_areas
WHERE latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
UNION SELECT file_name, area_no, 'bad_postcode' FROM entries
WHERE entry IS NULL OR NOT regexp_full_match(entry, '[A-Z][A-Z]?\d[A-Z0-9]?')
UNION SELECT file_name, area_no, 'repeated_postcode' FROM entries
WHERE entry IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY file_name, entry) > 1
