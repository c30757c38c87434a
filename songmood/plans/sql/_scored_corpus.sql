{{_explode}},
keyed AS (SELECT row_number() OVER () AS rid, * FROM exploded),
score_input AS (SELECT rid AS lyric_id, lyrics FROM keyed),
{{_scores}},
scored_corpus AS (SELECT k.doc_id, k.year, k.position, k.title, k.artist, k.lyrics,
                         s.sentiment_neg, s.sentiment_neu, s.sentiment_pos, s.sentiment_compound
                  FROM keyed k JOIN scores s ON s.lyric_id = k.rid)