WITH {{_chart_songs}},
report AS (SELECT year, sum(CAST(floor(sentiment_compound * 10000.0 + 0.5) AS BIGINT)) / count(sentiment_compound) / 10000.0 AS avg_compound FROM chart_songs GROUP BY year)
SELECT year, lag(year) OVER w AS prev_year, avg_compound, avg_compound - lag(avg_compound) OVER w AS delta_compound
FROM report WINDOW w AS (ORDER BY CAST(year AS INTEGER), year)
