-- Listings of every song in each source, by title and main artist.
WITH {{_chart}}, {{_tracks}}, {{_explode}},
listings AS (
  SELECT 1 AS source, title, artist FROM accepted
  UNION ALL SELECT 2, title, artist FROM lyrics_catalog
  UNION ALL SELECT 3, title, artist FROM tracks
  UNION ALL SELECT 4, title, artist FROM exploded
  UNION ALL SELECT 5, title, artist FROM (SELECT DISTINCT ON (event_id) * FROM release_events)
),
keyed_listings AS (
  SELECT source, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key,
         trim(regexp_replace(lower(regexp_replace(artist, '(?is) (featuring|feat\.|&) .*', '')), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key,
         trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS credit
  FROM listings
)
SELECT title_key, artist_key, count(*) FILTER (WHERE source = 1) AS chart_rows, count(*) FILTER (WHERE source = 2) AS lyrics_pages,
       count(*) FILTER (WHERE source = 3) AS playlist_items, count(*) FILTER (WHERE source = 4) AS corpus_listings,
       count(*) FILTER (WHERE source = 5) AS releases, count(DISTINCT credit) AS credits
FROM keyed_listings WHERE title_key <> '' AND artist_key <> '' GROUP BY title_key, artist_key
