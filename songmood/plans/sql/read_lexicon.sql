WITH {{_lexicon}}
SELECT * FROM lexicon
