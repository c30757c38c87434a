WITH {{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_scores}}
SELECT lyric_id, i, tok AS token,
       vf * (CASE WHEN but_i = 0 OR i = but_i THEN 1.0 WHEN i < but_i THEN 0.5 ELSE 1.5 END)::DOUBLE AS valence
FROM firsts
