WITH {{_chart_songs}}
SELECT year, count(*) FILTER (WHERE sentiment_compound >= 0.05) AS positive,
       count(*) FILTER (WHERE sentiment_compound > -0.05 AND sentiment_compound < 0.05) AS neutral,
       count(*) FILTER (WHERE sentiment_compound <= -0.05) AS negative
FROM chart_songs GROUP BY year
