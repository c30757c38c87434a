WITH {{_chart_songs}}
SELECT region, year, count(*) AS n_songs, sum(CAST(floor(sentiment_compound * 10000.0 + 0.5) AS BIGINT)) / count(sentiment_compound) / 10000.0 AS avg_compound
FROM chart_songs GROUP BY region, year
