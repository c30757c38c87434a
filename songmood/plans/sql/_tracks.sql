snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots),
tracks AS (
  SELECT snapshot_id, playlist, fetched_at, CAST(pos - 1 AS INTEGER) AS position,
         item.track.name AS title, item.track.artists[1].name AS artist
  FROM (SELECT snapshot_id, playlist, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM snaps)
),
keyed AS (
  SELECT *, trim(regexp_replace(lower(title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key, trim(regexp_replace(lower(artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key
  FROM tracks WHERE title IS NOT NULL AND artist IS NOT NULL
)