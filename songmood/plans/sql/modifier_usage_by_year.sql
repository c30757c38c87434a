WITH {{_chart_tokens}},
terms AS (SELECT DISTINCT term, kind FROM rule_terms WHERE kind IN ('booster', 'dampener', 'negator') AND NOT contains(term, ' ')),
totals AS (SELECT c.year, count(t.tok) AS tokens FROM chart_rows c LEFT JOIN tokens t USING (lyric_id) GROUP BY c.year),
kinds AS (SELECT year, tokens, kind FROM totals, (VALUES ('booster'), ('dampener'), ('negator')) k(kind)),
hits AS (
  SELECT y.year, m.kind FROM year_tokens y JOIN terms m ON m.term = y.token
  UNION ALL
  SELECT y.year, 'negator' FROM year_tokens y
  WHERE contains(y.token, 'n''t') AND y.token NOT IN (SELECT term FROM terms WHERE kind = 'negator')
),
counted AS (SELECT year, kind, count(*) AS n FROM hits GROUP BY year, kind)
SELECT k.year, k.kind, coalesce(c.n, 0) AS occurrences,
       CASE WHEN k.tokens > 0 THEN 1000.0 * coalesce(c.n, 0) / k.tokens END AS per_thousand
FROM kinds k LEFT JOIN counted c USING (year, kind)
