WITH {{_chart_songs}}
SELECT trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key, count(*) AS n_songs, count(DISTINCT year) AS n_years,
       min(year) AS first_year, max(year) AS last_year, sum(CAST(floor(sentiment_compound * 10000.0 + 0.5) AS BIGINT)) / count(sentiment_compound) / 10000.0 AS avg_compound
FROM chart_songs GROUP BY 1
