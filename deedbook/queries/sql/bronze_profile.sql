WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM price_paid) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM price_paid) AS row_count,
       ((SELECT count(*) FROM price_paid) - coalesce(sum(n), 0))::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (SELECT column_name FROM (DESCRIBE price_paid)) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
