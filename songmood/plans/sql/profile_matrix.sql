WITH {{_clean}}, {{_words}}, {{_word_scores}}, score_input AS (SELECT lyric_id, lyrics FROM clean), {{_scores}},
profile AS (SELECT lyric_id, 0 AS pos, sentiment_compound AS sentiment FROM scores
            UNION ALL SELECT lyric_id, pos, compound FROM word_scores WHERE pos <= 10)
SELECT lyric_id, max(sentiment) FILTER (WHERE pos = 0) AS p0,
   max(sentiment) FILTER (WHERE pos = 1) AS p1,
   max(sentiment) FILTER (WHERE pos = 2) AS p2,
   max(sentiment) FILTER (WHERE pos = 3) AS p3,
   max(sentiment) FILTER (WHERE pos = 4) AS p4,
   max(sentiment) FILTER (WHERE pos = 5) AS p5,
   max(sentiment) FILTER (WHERE pos = 6) AS p6,
   max(sentiment) FILTER (WHERE pos = 7) AS p7,
   max(sentiment) FILTER (WHERE pos = 8) AS p8,
   max(sentiment) FILTER (WHERE pos = 9) AS p9,
   max(sentiment) FILTER (WHERE pos = 10) AS p10
FROM profile GROUP BY lyric_id
