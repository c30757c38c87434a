WITH {{_tracks}}
SELECT snapshot_id, position, title, artist FROM tracks
