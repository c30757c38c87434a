SELECT doc_id, e.key AS year, e.value AS songs
FROM (SELECT doc_id, unnest(map_entries(corpus)) AS e FROM corpus_docs)
