WITH {{_tracks}}, {{_chart_songs}}
SELECT '2023' AS year, k.title, k.artist, min(k.fetched_at) AS first_seen, any_value(u.lyrics) AS lyrics,
       any_value(s.sentiment_neg) AS sentiment_neg, any_value(s.sentiment_neu) AS sentiment_neu,
       any_value(s.sentiment_pos) AS sentiment_pos, any_value(s.sentiment_compound) AS sentiment_compound
FROM keyed k JOIN usable u USING (title_key, artist_key) JOIN scores s USING (lyric_id)
GROUP BY k.title, k.artist
