word_tokens AS (SELECT lyric_id, pos, word, CASE WHEN length(word) < 2 THEN NULL WHEN regexp_full_match(word, '[^[:punct:]]{2,}(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")') THEN regexp_extract(word, '^([^[:punct:]]{2,})(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")$', 1) WHEN regexp_full_match(word, '(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")[^[:punct:]]{2,}') THEN regexp_extract(word, '^(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")([^[:punct:]]{2,})$', 1) ELSE word END AS tok FROM words),
word_lexicon AS (SELECT token, arg_max(mean, line_no) AS valence FROM valence_lexicon WHERE mean IS NOT NULL GROUP BY token),
word_vals AS (
  SELECT w.lyric_id, w.pos, w.word,
         CASE WHEN w.tok IS NULL OR lower(w.tok) IN (SELECT term FROM rule_terms WHERE kind IN ('booster', 'dampener'))
              THEN 0.0::DOUBLE ELSE coalesce(l.valence, 0.0::DOUBLE) END AS v,
         least(length(w.word) - length(replace(w.word, '!', '')), 4) * 0.292::DOUBLE
         + CASE WHEN length(w.word) - length(replace(w.word, '?', '')) > 3 THEN 0.96::DOUBLE
                WHEN length(w.word) - length(replace(w.word, '?', '')) > 1
                  THEN (length(w.word) - length(replace(w.word, '?', ''))) * 0.18::DOUBLE
                ELSE 0.0::DOUBLE END AS e
  FROM word_tokens w LEFT JOIN word_lexicon l ON l.token = lower(w.tok)
),
word_scores AS (
  SELECT lyric_id, pos, word,
         (floor(s / sqrt(s * s + 15.0) * 10000.0 + 0.5) / 10000.0)::DOUBLE AS compound
  FROM (SELECT *, CASE WHEN v > 0 THEN v + e WHEN v < 0 THEN v - e ELSE v END AS s FROM word_vals)
)