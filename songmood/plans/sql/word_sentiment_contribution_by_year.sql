-- Per chart year and lower-cased token: its summed valence after the context rules.
WITH {{_chart_songs}},
token_values AS (
  SELECT lyric_id, lower(tok) AS word,
         CAST(floor(vf * (CASE WHEN but_i = 0 OR i = but_i THEN 1.0 WHEN i < but_i THEN 0.5 ELSE 1.5 END)::DOUBLE
                    * 1000000.0 + 0.5) AS BIGINT) AS m
  FROM firsts
),
per_year AS (
  SELECT c.year, t.word, count(*) AS occurrences, sum(t.m) AS m
  FROM chart_rows c JOIN token_values t USING (lyric_id)
  GROUP BY c.year, t.word
)
SELECT year, word, occurrences, m / 1000000.0 AS contribution FROM per_year WHERE m <> 0
