-- Every cleaned page scored with the further rule terms, and how often these occur.
WITH added AS (
  SELECT term, kind, weight FROM more_rule_terms
  WHERE kind IN ('booster', 'dampener', 'negator', 'idiom') AND term NOT IN (SELECT term FROM main.rule_terms WHERE term IS NOT NULL)
),
rule_terms AS (SELECT term, kind, weight FROM main.rule_terms UNION ALL SELECT * FROM added),
{{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_scores}},
runs AS (
  SELECT lyric_id, unnest([l0, l0 || ' ' || lower(n1), l0 || ' ' || lower(n1) || ' ' || lower(n2)]) AS term FROM ctx
),
places AS (SELECT lyric_id, count(*) AS n FROM runs WHERE term IN (SELECT term FROM added) GROUP BY lyric_id)
SELECT s.lyric_id, coalesce(p.n, 0) AS added_terms, s.sentiment_neg, s.sentiment_neu, s.sentiment_pos, s.sentiment_compound
FROM scores s LEFT JOIN places p USING (lyric_id)
