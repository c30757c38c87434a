WITH {{_clean}}, {{_words}}, {{_word_scores}}
SELECT lyric_id, pos, word, compound FROM word_scores
