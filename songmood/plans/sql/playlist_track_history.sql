WITH {{_tracks}}
SELECT playlist, title_key, artist_key, count(DISTINCT snapshot_id) AS snapshots,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(position) AS best_position
FROM keyed GROUP BY playlist, title_key, artist_key
