WITH {{_clean}}, {{_words}}, {{_word_scores}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_scores}}
SELECT lyric_id, 0 AS pos, 'song' AS label, sentiment_compound AS sentiment FROM scores
UNION ALL
SELECT lyric_id, pos, word, compound FROM word_scores
