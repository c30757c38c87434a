SELECT title_key, artist_key, count(*) AS pages, count(DISTINCT raw_lyrics) AS distinct_texts,
       count(*) FILTER (WHERE raw_lyrics IS NULL OR raw_lyrics = '') AS null_or_empty,
       min(lyric_id) AS min_lyric_id, max(lyric_id) AS max_lyric_id
FROM (SELECT *, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key, trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key FROM lyrics_catalog)
GROUP BY title_key, artist_key HAVING count(*) >= 2
