WITH {{_chart}},
missing AS (SELECT a.title_key, a.artist_key, count(*) AS chart_rows FROM accepted a ANTI JOIN pages p USING (title_key, artist_key) GROUP BY ALL),
songs AS (SELECT *, list_distinct(list_transform(range(1, greatest(length(title_key) - 2, 1) + 1), lambda i: substr(title_key, i, 3))) AS tg,
                 list_distinct(list_transform(range(1, greatest(length(artist_key) - 2, 1) + 1), lambda i: substr(artist_key, i, 3))) AS ag FROM missing),
found AS (SELECT lyric_id, list_distinct(list_transform(range(1, greatest(length(title_key) - 2, 1) + 1), lambda i: substr(title_key, i, 3))) AS tg,
                 list_distinct(list_transform(range(1, greatest(length(artist_key) - 2, 1) + 1), lambda i: substr(artist_key, i, 3))) AS ag
          FROM pages WHERE raw_lyrics IS NOT NULL AND raw_lyrics <> ''),
pairs AS (
  SELECT s.title_key, s.artist_key, f.lyric_id,
         least(len(list_intersect(s.tg, f.tg)) / len(list_distinct(s.tg || f.tg)), len(list_intersect(s.ag, f.ag)) / len(list_distinct(s.ag || f.ag))) AS similarity
  FROM songs s CROSS JOIN found f
),
best AS (SELECT * FROM pairs WHERE similarity >= 0.6
         QUALIFY row_number() OVER (PARTITION BY title_key, artist_key ORDER BY similarity DESC, lyric_id) = 1)
SELECT m.title_key, m.artist_key, m.chart_rows, b.lyric_id, b.similarity
FROM missing m LEFT JOIN best b USING (title_key, artist_key)
