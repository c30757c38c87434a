WITH {{_scored_corpus}}
SELECT year, count(*) AS n_songs, sum(CAST(floor(sentiment_neg * 1000.0 + 0.5) AS BIGINT)) / count(sentiment_neg) / 1000.0 AS avg_neg, sum(CAST(floor(sentiment_neu * 1000.0 + 0.5) AS BIGINT)) / count(sentiment_neu) / 1000.0 AS avg_neu,
       sum(CAST(floor(sentiment_pos * 1000.0 + 0.5) AS BIGINT)) / count(sentiment_pos) / 1000.0 AS avg_pos, sum(CAST(floor(sentiment_compound * 10000.0 + 0.5) AS BIGINT)) / count(sentiment_compound) / 10000.0 AS avg_compound
FROM scored_corpus WHERE sentiment_compound IS NOT NULL GROUP BY year
