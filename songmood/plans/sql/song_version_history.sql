-- Runs of equal lyrics among each song's pages, in the order in which they were fetched.
WITH {{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_scores}},
fetched AS (
  SELECT lyric_id, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key,
         trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key, c.lyrics, p.fetched_at
  FROM clean c JOIN (SELECT lyric_id, fetched_at FROM lyrics_catalog) p USING (lyric_id)
),
marked AS (
  SELECT *, lyrics IS DISTINCT FROM lag(lyrics) OVER w OR row_number() OVER w = 1 AS starts
  FROM fetched WINDOW w AS (PARTITION BY title_key, artist_key ORDER BY fetched_at, lyric_id)
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY title_key, artist_key ORDER BY fetched_at, lyric_id) AS version FROM marked
),
versions AS (
  SELECT title_key, artist_key, version, first(lyric_id ORDER BY fetched_at, lyric_id) AS lyric_id, min(fetched_at) AS valid_from, count(*) AS pages
  FROM numbered GROUP BY title_key, artist_key, version
)
SELECT v.title_key, v.artist_key, v.lyric_id, v.valid_from,
       lead(v.valid_from) OVER (PARTITION BY v.title_key, v.artist_key ORDER BY v.version) AS valid_to, v.pages, s.sentiment_compound
FROM versions v JOIN scores s USING (lyric_id)
