WITH {{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_tokens}}
SELECT lyric_id, i, tok AS token FROM tokens
