lexicon AS (
  SELECT token, arg_max(mean, line_no) AS valence FROM valence_lexicon WHERE mean IS NOT NULL GROUP BY token
),
{{_tokens}},
boost_terms AS (SELECT term, weight FROM rule_terms WHERE kind IN ('booster', 'dampener') AND NOT contains(term, ' ')),
phrase_terms AS (SELECT term FROM rule_terms WHERE kind IN ('booster', 'dampener') AND contains(term, ' ')),
neg_terms AS (SELECT term FROM rule_terms WHERE kind = 'negator'),
idiom_terms AS (SELECT term, weight FROM rule_terms WHERE kind = 'idiom'),
ctx AS (
  SELECT lyric_id, i, tok, lower(tok) AS l0,
         lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2, lag(tok, 3) OVER w AS p3,
         lead(tok, 1) OVER w AS n1, lead(tok, 2) OVER w AS n2
  FROM tokens WINDOW w AS (PARTITION BY lyric_id ORDER BY i)
),
per_song AS (
  SELECT lyric_id, count(*) FILTER (WHERE (upper(tok) = tok AND lower(tok) <> tok)) AS n_upper, count(*) AS n_tok,
         coalesce(min(i) FILTER (WHERE lower(tok) = 'but'), 0) AS but_i
  FROM tokens GROUP BY lyric_id
),
looked AS (
  SELECT c.*, x0.valence AS val0,
         b1.weight AS w1, b2.weight AS w2, b3.weight AS w3,
         (g1.term IS NOT NULL OR contains(lower(c.p1), 'n''t')) AS ng1,
         (g2.term IS NOT NULL OR contains(lower(c.p2), 'n''t')) AS ng2,
         (g3.term IS NOT NULL OR contains(lower(c.p3), 'n''t')) AS ng3,
         coalesce(CASE WHEN c.n2 IS NOT NULL THEN d7.weight END, CASE WHEN c.n1 IS NOT NULL THEN d6.weight END,
                  d1.weight, d2.weight, d3.weight, d4.weight, d5.weight) AS idiom_w,
         (f1.term IS NOT NULL OR f2.term IS NOT NULL) AS phrase,
         x1.token IS NOT NULL AS in1, x2.token IS NOT NULL AS in2, x3.token IS NOT NULL AS in3,
         (s.n_upper > 0 AND s.n_upper < s.n_tok) AS cap, s.but_i,
         (x0.valence IS NULL
          OR c.l0 IN (SELECT term FROM rule_terms WHERE kind IN ('booster', 'dampener'))
          OR (c.l0 = 'kind' AND lower(c.n1) = 'of')) AS skip
  FROM ctx c JOIN per_song s USING (lyric_id)
  LEFT JOIN lexicon x0 ON x0.token = c.l0
  LEFT JOIN lexicon x1 ON x1.token = lower(c.p1)
  LEFT JOIN lexicon x2 ON x2.token = lower(c.p2)
  LEFT JOIN lexicon x3 ON x3.token = lower(c.p3)
  LEFT JOIN boost_terms b1 ON b1.term = lower(c.p1)
  LEFT JOIN boost_terms b2 ON b2.term = lower(c.p2)
  LEFT JOIN boost_terms b3 ON b3.term = lower(c.p3)
  LEFT JOIN neg_terms g1 ON g1.term = lower(c.p1)
  LEFT JOIN neg_terms g2 ON g2.term = lower(c.p2)
  LEFT JOIN neg_terms g3 ON g3.term = lower(c.p3)
  LEFT JOIN idiom_terms d1 ON d1.term = c.p1 || ' ' || c.tok
  LEFT JOIN idiom_terms d2 ON d2.term = c.p2 || ' ' || c.p1 || ' ' || c.tok
  LEFT JOIN idiom_terms d3 ON d3.term = c.p2 || ' ' || c.p1
  LEFT JOIN idiom_terms d4 ON d4.term = c.p3 || ' ' || c.p2 || ' ' || c.p1
  LEFT JOIN idiom_terms d5 ON d5.term = c.p3 || ' ' || c.p2
  LEFT JOIN idiom_terms d6 ON d6.term = c.tok || ' ' || c.n1
  LEFT JOIN idiom_terms d7 ON d7.term = c.tok || ' ' || c.n1 || ' ' || c.n2
  LEFT JOIN phrase_terms f1 ON f1.term = c.p3 || ' ' || c.p2
  LEFT JOIN phrase_terms f2 ON f2.term = c.p2 || ' ' || c.p1
),
r0 AS (
  SELECT *, CASE WHEN skip THEN 0.0::DOUBLE
                 WHEN (upper(tok) = tok AND lower(tok) <> tok) AND cap THEN (CASE WHEN val0 > 0 THEN val0 + 0.733 ELSE val0 - 0.733 END)
                 ELSE val0 END AS v0
  FROM looked
),
r1 AS (
  SELECT *, CASE WHEN (NOT skip AND p1 IS NOT NULL AND NOT in1) THEN
              (CASE WHEN ng1 THEN (v0 + coalesce(CASE WHEN (upper(p1) = p1 AND lower(p1) <> p1) AND cap THEN (CASE WHEN v0 > 0 THEN (CASE WHEN v0 < 0 THEN -w1 ELSE w1 END) + 0.733 ELSE (CASE WHEN v0 < 0 THEN -w1 ELSE w1 END) - 0.733 END) ELSE (CASE WHEN v0 < 0 THEN -w1 ELSE w1 END) END, 0.0::DOUBLE) * 1.0) * -0.74 ELSE (v0 + coalesce(CASE WHEN (upper(p1) = p1 AND lower(p1) <> p1) AND cap THEN (CASE WHEN v0 > 0 THEN (CASE WHEN v0 < 0 THEN -w1 ELSE w1 END) + 0.733 ELSE (CASE WHEN v0 < 0 THEN -w1 ELSE w1 END) - 0.733 END) ELSE (CASE WHEN v0 < 0 THEN -w1 ELSE w1 END) END, 0.0::DOUBLE) * 1.0) END)
            ELSE v0 END AS v1
  FROM r0
),
r2 AS (
  SELECT *, CASE WHEN (NOT skip AND p2 IS NOT NULL AND NOT in2) THEN
              (CASE WHEN p2 = 'never' AND p1 IN ('so', 'this') THEN (v1 + coalesce(CASE WHEN (upper(p2) = p2 AND lower(p2) <> p2) AND cap THEN (CASE WHEN v1 > 0 THEN (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) + 0.733 ELSE (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) - 0.733 END) ELSE (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) END, 0.0::DOUBLE) * 0.95) * 1.5
                    WHEN ng2 THEN (v1 + coalesce(CASE WHEN (upper(p2) = p2 AND lower(p2) <> p2) AND cap THEN (CASE WHEN v1 > 0 THEN (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) + 0.733 ELSE (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) - 0.733 END) ELSE (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) END, 0.0::DOUBLE) * 0.95) * -0.74 ELSE (v1 + coalesce(CASE WHEN (upper(p2) = p2 AND lower(p2) <> p2) AND cap THEN (CASE WHEN v1 > 0 THEN (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) + 0.733 ELSE (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) - 0.733 END) ELSE (CASE WHEN v1 < 0 THEN -w2 ELSE w2 END) END, 0.0::DOUBLE) * 0.95) END)
            ELSE v1 END AS v2
  FROM r1
),
r3 AS (
  SELECT *, CASE WHEN (NOT skip AND p3 IS NOT NULL AND NOT in3) THEN
              (CASE WHEN (p3 = 'never' AND p2 IN ('so', 'this')) OR p1 IN ('so', 'this') THEN (v2 + coalesce(CASE WHEN (upper(p3) = p3 AND lower(p3) <> p3) AND cap THEN (CASE WHEN v2 > 0 THEN (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) + 0.733 ELSE (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) - 0.733 END) ELSE (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) END, 0.0::DOUBLE) * 0.9) * 1.25
                    WHEN ng3 THEN (v2 + coalesce(CASE WHEN (upper(p3) = p3 AND lower(p3) <> p3) AND cap THEN (CASE WHEN v2 > 0 THEN (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) + 0.733 ELSE (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) - 0.733 END) ELSE (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) END, 0.0::DOUBLE) * 0.9) * -0.74 ELSE (v2 + coalesce(CASE WHEN (upper(p3) = p3 AND lower(p3) <> p3) AND cap THEN (CASE WHEN v2 > 0 THEN (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) + 0.733 ELSE (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) - 0.733 END) ELSE (CASE WHEN v2 < 0 THEN -w3 ELSE w3 END) END, 0.0::DOUBLE) * 0.9) END)
            ELSE v2 END AS v3a
  FROM r2
),
r4 AS (
  SELECT *, CASE WHEN NOT skip AND p3 IS NOT NULL AND NOT in3 THEN
     (CASE WHEN phrase THEN coalesce(idiom_w, v3a) + -0.293 ELSE coalesce(idiom_w, v3a) END)
     ELSE v3a END AS v3
  FROM r3
),
r5 AS (
  SELECT lyric_id, i, tok, but_i,
         CASE WHEN NOT skip AND p1 IS NOT NULL AND NOT in1 AND lower(p1) = 'least'
                   AND (p2 IS NULL OR lower(p2) NOT IN ('at', 'very'))
              THEN v3 * -0.74 ELSE v3 END AS v
  FROM r4
),
firsts AS (
  SELECT *, first_value(v) OVER (PARTITION BY lyric_id, tok ORDER BY i) AS vf FROM r5
),
finals AS (
  SELECT lyric_id,
         CAST(floor(vf * (CASE WHEN but_i = 0 OR i = but_i THEN 1.0 WHEN i < but_i THEN 0.5 ELSE 1.5 END)::DOUBLE
                    * 1000000.0 + 0.5) AS BIGINT) AS vm
  FROM firsts
),
sums AS (
  SELECT lyric_id, sum(vm) AS s_m,
         sum(CASE WHEN vm > 0 THEN vm + 1000000 ELSE 0 END) AS p_m,
         sum(CASE WHEN vm < 0 THEN 1000000 - vm ELSE 0 END) AS n_m,
         count(*) FILTER (WHERE vm = 0) AS z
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
  SELECT m.lyric_id, m.is_null, m.e,
         coalesce(s.s_m, 0) / 1000000.0::DOUBLE AS s,
         coalesce(s.p_m, 0) / 1000000.0::DOUBLE AS pos,
         coalesce(s.n_m, 0) / 1000000.0::DOUBLE AS neg,
         coalesce(s.z, 0)::DOUBLE AS zero
  FROM emph m LEFT JOIN sums s USING (lyric_id)
),
shares AS (
  SELECT lyric_id, is_null,
         CASE WHEN s > 0 THEN s + e WHEN s < 0 THEN s - e ELSE s END AS s_e,
         CASE WHEN pos > neg THEN pos + e ELSE pos END AS pos_e,
         CASE WHEN pos < neg THEN neg + e ELSE neg END AS neg_e,
         zero
  FROM parts
),
scores AS (
  SELECT lyric_id,
    CASE WHEN is_null THEN NULL WHEN pos_e + neg_e + zero > 0
         THEN floor(neg_e / (pos_e + neg_e + zero) * 1000.0 + 0.5) / 1000.0 ELSE 0.0 END::DOUBLE AS sentiment_neg,
    CASE WHEN is_null THEN NULL WHEN pos_e + neg_e + zero > 0
         THEN floor(zero / (pos_e + neg_e + zero) * 1000.0 + 0.5) / 1000.0 ELSE 0.0 END::DOUBLE AS sentiment_neu,
    CASE WHEN is_null THEN NULL WHEN pos_e + neg_e + zero > 0
         THEN floor(pos_e / (pos_e + neg_e + zero) * 1000.0 + 0.5) / 1000.0 ELSE 0.0 END::DOUBLE AS sentiment_pos,
    CASE WHEN is_null THEN NULL
         ELSE floor(s_e / sqrt(s_e * s_e + 15.0) * 10000.0 + 0.5) / 10000.0 END::DOUBLE AS sentiment_compound
  FROM shares
)