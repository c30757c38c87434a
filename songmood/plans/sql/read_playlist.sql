SELECT snapshot_id, any_value(playlist) AS playlist, any_value(fetched_at) AS fetched_at,
       CAST(len(any_value(items)) AS INTEGER) AS n_items
FROM playlist_snapshots GROUP BY snapshot_id
