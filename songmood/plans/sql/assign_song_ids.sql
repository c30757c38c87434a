WITH {{_chart}}
SELECT sha256(json_object('year', year, 'title', title, 'artist', artist)::VARCHAR) AS song_id,
       year, title, artist, count(*) AS n_rows
FROM accepted GROUP BY year, title, artist
