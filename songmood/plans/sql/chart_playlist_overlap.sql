WITH {{_tracks}}, {{_chart}},
t AS (SELECT title_key, artist_key, count(DISTINCT snapshot_id) AS snapshots FROM keyed GROUP BY ALL),
c AS (SELECT title_key, artist_key, list_sort(list(DISTINCT year)) AS chart_years, count(*) AS chart_rows FROM accepted GROUP BY ALL)
SELECT title_key, artist_key, chart_years, chart_rows, snapshots FROM t JOIN c USING (title_key, artist_key)
