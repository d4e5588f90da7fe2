SELECT * EXCLUDE (line_id, file_path), file_path[15:18]::INTEGER AS file_year
FROM landed_records
WHERE regexp_full_match(file_path, 'historical/pp-(201[7-9]|202[0-5])\.csv')
