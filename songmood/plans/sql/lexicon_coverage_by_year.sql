WITH {{_chart_tokens}},
per AS (SELECT c.year, count(t.tok) AS tokens, count(l.token) AS in_lexicon
        FROM chart_rows c LEFT JOIN tokens t USING (lyric_id) LEFT JOIN lexicon l ON l.token = lower(t.tok)
        GROUP BY c.year)
SELECT year, tokens, in_lexicon, CASE WHEN tokens > 0 THEN in_lexicon / tokens END AS coverage FROM per
