WITH {{_explode}}
SELECT year, title, artist, count(*) AS listings, count(DISTINCT doc_id) AS documents,
       count(DISTINCT lyrics) AS lyrics_versions, count(*) FILTER (WHERE lyrics IS NULL) AS null_lyrics
FROM exploded WHERE title IS NOT NULL AND artist IS NOT NULL
GROUP BY year, title, artist HAVING count(*) >= 2
