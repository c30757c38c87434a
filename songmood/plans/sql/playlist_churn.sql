WITH {{_tracks}},
ordered AS (
  SELECT snapshot_id, playlist, fetched_at,
         lag(snapshot_id) OVER (PARTITION BY playlist ORDER BY fetched_at, snapshot_id) AS prev_snapshot_id
  FROM snaps
),
sets AS (SELECT DISTINCT snapshot_id, title_key, artist_key FROM keyed)
SELECT o.snapshot_id, o.playlist, o.fetched_at, o.prev_snapshot_id,
  (SELECT count(*) FROM sets c WHERE c.snapshot_id = o.snapshot_id AND NOT EXISTS (
     SELECT 1 FROM sets p WHERE p.snapshot_id = o.prev_snapshot_id AND p.title_key = c.title_key AND p.artist_key = c.artist_key)) AS added,
  (SELECT count(*) FROM sets p WHERE p.snapshot_id = o.prev_snapshot_id AND NOT EXISTS (
     SELECT 1 FROM sets c WHERE c.snapshot_id = o.snapshot_id AND p.title_key = c.title_key AND p.artist_key = c.artist_key)) AS removed
FROM ordered o
