WITH {{_clean}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_tokens}}, {{_lexicon}},
placed AS (SELECT t.lyric_id, t.i, lower(t.tok) AS token, l.valence FROM tokens t LEFT JOIN lexicon l ON l.token = lower(t.tok)),
context AS (
  SELECT lyric_id, token, list_filter([lag(valence, 1) OVER w, lag(valence, 2) OVER w, lag(valence, 3) OVER w,
                                       lead(valence, 1) OVER w, lead(valence, 2) OVER w, lead(valence, 3) OVER w], lambda x: x IS NOT NULL) AS near
  FROM placed WINDOW w AS (PARTITION BY lyric_id ORDER BY i)
)
SELECT token, count(*) AS occurrences, count(DISTINCT lyric_id) AS pages, CAST(sum(len(near)) AS BIGINT) AS context_words,
       CASE WHEN sum(len(near)) > 0 THEN sum(list_sum(near)) / sum(len(near)) END AS context_valence
FROM context
WHERE token NOT IN (SELECT token FROM lexicon WHERE token IS NOT NULL) AND token NOT IN (SELECT term FROM rule_terms WHERE term IS NOT NULL)
GROUP BY token
