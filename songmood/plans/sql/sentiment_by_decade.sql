WITH {{_chart_songs}}
SELECT substr(year, 1, 3) || '0s' AS decade, count(*) AS n_songs, sum(CAST(floor(sentiment_compound * 10000.0 + 0.5) AS BIGINT)) / count(sentiment_compound) / 10000.0 AS avg_compound,
       min(year) AS min_year, max(year) AS max_year
FROM chart_songs WHERE regexp_full_match(year, '[0-9]{4}') GROUP BY 1
