WITH {{_chart_songs}},
b AS (SELECT year, CAST(least(floor((sentiment_compound + 1) * 10.0), 19) AS INTEGER) AS bucket FROM chart_songs)
SELECT year, bucket, -1.0 + bucket / 10.0 AS lower, count(*) AS songs FROM b GROUP BY year, bucket
