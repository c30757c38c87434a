WITH {{_tracks}}, {{_chart_songs}},
scored_items AS (SELECT k.snapshot_id, s.sentiment_compound FROM keyed k JOIN usable u USING (title_key, artist_key)
                 JOIN scores s USING (lyric_id))
SELECT n.snapshot_id, n.playlist, n.fetched_at, CAST(coalesce(len(n.items), 0) AS INTEGER) AS n_items,
       count(i.sentiment_compound) AS n_scored,
       CASE WHEN count(i.sentiment_compound) > 0 THEN sum(CAST(floor(i.sentiment_compound * 10000.0 + 0.5) AS BIGINT)) / count(i.sentiment_compound) / 10000.0 END AS avg_compound
FROM snaps n LEFT JOIN scored_items i USING (snapshot_id)
GROUP BY n.snapshot_id, n.playlist, n.fetched_at, n.items
