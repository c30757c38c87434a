WITH {{_explode}}
SELECT year, list({'title': title, 'artist': artist, 'lyrics': lyrics} ORDER BY doc_id, position) AS songs
FROM exploded GROUP BY year
