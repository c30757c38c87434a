lexicon AS (
  SELECT token, arg_max(mean, line_no) AS valence FROM valence_lexicon WHERE mean IS NOT NULL GROUP BY token
)