SELECT town, hk_concentration, latitude, longitude,
       concat(town, ' (', districts, ')') AS label,
       concat('<b>', town, '</b><br>Postcode: ', districts, '<br>Concentration: ', hk_concentration, '<br>', notes)
           AS description,
       CASE hk_concentration WHEN 'high' THEN '#FF4B4B' ELSE '#FFA500' END AS color
FROM (SELECT *, array_to_string(postcodes, ', ') AS districts FROM community_areas)
