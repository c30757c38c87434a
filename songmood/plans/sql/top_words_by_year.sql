WITH {{_chart_tokens}},
freq AS (SELECT y.year, y.token AS word, count(*) AS occurrences FROM year_tokens y JOIN lexicon l ON l.token = y.token
         GROUP BY y.year, y.token),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY occurrences DESC, word) AS rank FROM freq)
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.word, r.occurrences, l.valence
FROM ranked r JOIN lexicon l ON l.token = r.word WHERE r.rank <= 10
