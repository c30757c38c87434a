-- Scores from lexicon valences alone (no context rules).
WITH {{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean),
lexicon AS (SELECT token, arg_max(mean, line_no) AS valence FROM valence_lexicon WHERE mean IS NOT NULL GROUP BY token),
{{_tokens}},
finals AS (
  SELECT t.lyric_id, CAST(floor(CASE WHEN lower(t.tok) IN (SELECT term FROM rule_terms WHERE kind IN ('booster', 'dampener'))
                                     THEN 0.0 ELSE coalesce(l.valence, 0.0) END * 1000000.0 + 0.5) AS BIGINT) AS vm
  FROM tokens t LEFT JOIN lexicon l ON l.token = lower(t.tok)
),
sums AS (
  SELECT lyric_id, sum(vm) AS s_m, sum(CASE WHEN vm > 0 THEN vm + 1000000 ELSE 0 END) AS p_m,
         sum(CASE WHEN vm < 0 THEN 1000000 - vm ELSE 0 END) AS n_m, count(*) FILTER (WHERE vm = 0) AS z
  FROM finals GROUP BY lyric_id
),
emph AS (
  SELECT lyric_id, lyrics IS NULL AS is_null,
         least(length(lyrics) - length(replace(lyrics, '!', '')), 4) * 0.292::DOUBLE
         + CASE WHEN length(lyrics) - length(replace(lyrics, '?', '')) > 3 THEN 0.96::DOUBLE
                WHEN length(lyrics) - length(replace(lyrics, '?', '')) > 1
                  THEN (length(lyrics) - length(replace(lyrics, '?', ''))) * 0.18::DOUBLE
                ELSE 0.0::DOUBLE END AS e
  FROM score_input
),
parts AS (
  SELECT m.lyric_id, m.is_null, m.e, coalesce(s.s_m, 0) / 1000000.0::DOUBLE AS s,
         coalesce(s.p_m, 0) / 1000000.0::DOUBLE AS pos, coalesce(s.n_m, 0) / 1000000.0::DOUBLE AS neg,
         coalesce(s.z, 0)::DOUBLE AS zero
  FROM emph m LEFT JOIN sums s USING (lyric_id)
),
shares AS (
  SELECT lyric_id, is_null, CASE WHEN s > 0 THEN s + e WHEN s < 0 THEN s - e ELSE s END AS s_e,
         CASE WHEN pos > neg THEN pos + e ELSE pos END AS pos_e, CASE WHEN pos < neg THEN neg + e ELSE neg END AS neg_e, zero
  FROM parts
)
SELECT lyric_id,
  CASE WHEN pos_e + neg_e + zero > 0 THEN floor(neg_e / (pos_e + neg_e + zero) * 1000.0 + 0.5) / 1000.0 ELSE 0.0 END::DOUBLE AS sentiment_neg,
  CASE WHEN pos_e + neg_e + zero > 0 THEN floor(zero / (pos_e + neg_e + zero) * 1000.0 + 0.5) / 1000.0 ELSE 0.0 END::DOUBLE AS sentiment_neu,
  CASE WHEN pos_e + neg_e + zero > 0 THEN floor(pos_e / (pos_e + neg_e + zero) * 1000.0 + 0.5) / 1000.0 ELSE 0.0 END::DOUBLE AS sentiment_pos,
  (floor(s_e / sqrt(s_e * s_e + 15.0) * 10000.0 + 0.5) / 10000.0)::DOUBLE AS sentiment_compound
FROM shares
