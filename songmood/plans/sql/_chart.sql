chart AS (
  SELECT entry_id, region, regexp_replace(year, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS year,
         CASE WHEN length(title) >= 2 AND starts_with(title, '''') AND ends_with(title, '''')
              THEN substr(title, 2, length(title) - 2) ELSE title END AS title,
         artist
  FROM chart_entries
),
flagged AS (
  SELECT *, CASE WHEN year IS NULL OR year = '' THEN 'missing year'
                 WHEN title IS NULL OR title = '' THEN 'missing title'
                 WHEN artist IS NULL OR artist = '' THEN 'missing artist' END AS reason
  FROM chart
),
accepted AS (
  SELECT entry_id, region, year, title, artist, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key, trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key
  FROM flagged WHERE reason IS NULL
),
pages AS (
  SELECT title_key, artist_key, lyric_id, title, artist, raw_lyrics, pages FROM (
    SELECT *, row_number() OVER (PARTITION BY title_key, artist_key
                                 ORDER BY coalesce(length(raw_lyrics), -1) DESC, raw_lyrics DESC NULLS LAST, lyric_id) AS rn,
           count(*) OVER (PARTITION BY title_key, artist_key) AS pages
    FROM (SELECT *, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key, trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key FROM lyrics_catalog)
  ) WHERE rn = 1
)