{{_chart}},
usable AS (
  SELECT title_key, artist_key, lyric_id, regexp_replace(replace(CASE WHEN raw_lyrics IS NULL THEN NULL WHEN contains(raw_lyrics, chr(10)) THEN regexp_replace(raw_lyrics, '^[^\n]*\n', '') ELSE '' END, chr(10), ' '), '\[[^\]]*\]', '', 'g') AS lyrics
  FROM pages WHERE raw_lyrics IS NOT NULL AND raw_lyrics <> ''
),
score_input AS (SELECT lyric_id, lyrics FROM usable),
{{_scores}},
chart_rows AS (
  SELECT a.entry_id, a.region, a.year, a.title, a.artist, a.title_key, a.artist_key, u.lyric_id
  FROM accepted a JOIN usable u USING (title_key, artist_key)
),
chart_songs AS (SELECT c.*, s.sentiment_neg, s.sentiment_neu, s.sentiment_pos, s.sentiment_compound
                FROM chart_rows c JOIN scores s USING (lyric_id))