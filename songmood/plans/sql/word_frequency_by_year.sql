WITH {{_chart_tokens}},
totals AS (SELECT c.year, count(t.tok) AS tokens FROM chart_rows c LEFT JOIN tokens t USING (lyric_id) GROUP BY c.year)
SELECT y.year, y.token AS word, count(*) AS occurrences, count(DISTINCT y.entry_id) AS songs,
       1000.0 * count(*) / any_value(t.tokens) AS per_thousand
FROM year_tokens y JOIN lexicon l ON l.token = y.token JOIN totals t USING (year)
GROUP BY y.year, y.token
