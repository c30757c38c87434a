entries AS (SELECT doc_id, e.key AS year, e.value AS songs FROM (SELECT doc_id, unnest(map_entries(corpus)) AS e FROM corpus_docs)),
exploded AS (
  SELECT doc_id, year, CAST(pos - 1 AS INTEGER) AS position, s.title AS title, s.artist AS artist, s.lyrics AS lyrics
  FROM (SELECT doc_id, year, unnest(songs) AS s, generate_subscripts(songs, 1) AS pos FROM entries WHERE len(songs) > 0)
)