WITH {{_clean}}, {{_words}}, {{_word_scores}}, {{_chart}},
parts AS (SELECT lyric_id, 1 + (10 * (pos - 1)) // n AS part, CAST(floor(compound * 10000.0 + 0.5) AS BIGINT) AS c
          FROM word_scores JOIN (SELECT lyric_id, max(pos) AS n FROM word_scores GROUP BY lyric_id) USING (lyric_id))
SELECT substr(a.year, 1, 3) || '0s' AS decade, part, count(*) AS words, sum(c) / count(*) / 10000.0 AS avg_compound
FROM accepted a JOIN pages p USING (title_key, artist_key) JOIN parts USING (lyric_id)
WHERE regexp_full_match(a.year, '[0-9]{4}') GROUP BY ALL
