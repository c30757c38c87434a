-- Every cleaned catalog page with its scores, all context rules applied.
WITH {{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_scores}}
SELECT c.lyric_id, c.title, c.artist, c.lyrics, s.sentiment_neg, s.sentiment_neu, s.sentiment_pos, s.sentiment_compound
FROM clean c JOIN scores s USING (lyric_id)
