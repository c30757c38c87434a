WITH {{_scored_corpus}}
SELECT doc_id || '-' || year || '-' || position AS doc_key, year, title, artist, lyrics,
       sentiment_neg, sentiment_neu, sentiment_pos, sentiment_compound
FROM scored_corpus
