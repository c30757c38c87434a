-- Typed chart rows.
SELECT entry_id, region, regexp_replace(year, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS year,
       CASE WHEN length(title) >= 2 AND starts_with(title, '''') AND ends_with(title, '''')
            THEN substr(title, 2, length(title) - 2) ELSE title END AS title,
       artist
FROM chart_entries
