WITH spellings AS (
    SELECT postcode, upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')) AS rest, count(*) AS record_count
    FROM price_paid
    WHERE postcode IS NOT NULL
    GROUP BY postcode
)
SELECT postcode, split_part(trim(upper(postcode), ' '), ' ', 1) AS postcode_district,
       CASE WHEN regexp_full_match(rest, '[A-Z][A-Z]?\d[A-Z0-9]?\d[A-Z][A-Z]') THEN rest[:-4] || ' ' || rest[-3:] END
           AS repaired_postcode,
       repaired_postcode[:-5] AS repaired_district, record_count
FROM spellings
WHERE repaired_district IS DISTINCT FROM postcode_district
