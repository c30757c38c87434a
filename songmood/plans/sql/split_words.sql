WITH {{_clean}}, {{_words}}
SELECT lyric_id, pos, word FROM words
