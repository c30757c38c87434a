WITH {{_scored_corpus}}
SELECT * FROM scored_corpus
