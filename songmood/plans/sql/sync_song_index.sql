WITH {{_scored_corpus}}
SELECT sha256(json_object('year', s.year, 'title', s.title, 'artist', s.artist)::VARCHAR) AS song_id, s.year, s.title, s.artist,
       s.doc_id, s.lyrics, s.sentiment_neg, s.sentiment_neu, s.sentiment_pos, s.sentiment_compound
FROM scored_corpus s JOIN (SELECT DISTINCT doc_id, written_at FROM corpus_docs) d USING (doc_id)
WHERE s.title IS NOT NULL AND s.artist IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.year, s.title, s.artist ORDER BY d.written_at DESC, s.doc_id DESC, s.position) = 1
