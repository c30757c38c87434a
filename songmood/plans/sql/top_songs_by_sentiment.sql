WITH {{_chart_songs}},
ranked AS (
  SELECT year, 'positive' AS direction, row_number() OVER (PARTITION BY year ORDER BY sentiment_compound DESC, entry_id) AS rank,
         entry_id, title, artist, sentiment_compound AS compound FROM chart_songs
  UNION ALL
  SELECT year, 'negative', row_number() OVER (PARTITION BY year ORDER BY sentiment_compound ASC, entry_id),
         entry_id, title, artist, sentiment_compound FROM chart_songs
)
SELECT year, direction, CAST(rank AS INTEGER) AS rank, entry_id, title, artist, compound FROM ranked WHERE rank <= 10
