WITH {{_chart_songs}},
page_words AS (
  SELECT lyric_id, len(ws) AS n_words, len(list_distinct(ws)) AS n_distinct
  FROM (SELECT lyric_id, list_filter(string_split_regex(lyrics, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+'), lambda x: x <> '') AS ws FROM usable)
)
SELECT c.year, count(*) AS n_songs, avg(p.n_words) AS avg_words, max(p.n_words) AS max_words,
       avg(CASE WHEN p.n_words > 0 THEN p.n_distinct / p.n_words END) AS avg_distinct_share
FROM chart_rows c JOIN page_words p USING (lyric_id) GROUP BY c.year
