WITH {{_chart_songs}},
per_year AS (SELECT year, CAST(year AS INTEGER) AS y, count(*) AS n,
                    sum(CAST(floor(sentiment_compound * 10000.0 + 0.5) AS BIGINT)) AS s
             FROM chart_songs WHERE regexp_full_match(year, '[0-9]+') GROUP BY year)
SELECT a.year, sum(b.n) AS n_songs, sum(b.s) / sum(b.n) / 10000.0 AS avg_compound
FROM per_year a JOIN per_year b ON b.y BETWEEN a.y - 2 AND a.y
GROUP BY a.year
