"""Playlist snapshots: tracks, per-track history, churn and chart overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songmood.operators.catalog import KEYS, with_keys


def playlist_tracks(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, position, title, artist) per item, first artist only.

    ``snapshots`` should hold one row per snapshot (``distinct_snapshots``).
    A null track gives null title and artist; null or empty items give no rows.
    """
    return (snapshots.select("snapshot_id", F.posexplode("items").alias("position", "item"))
            .select("snapshot_id", F.col("position").cast("int").alias("position"),
                    F.col("item.track.name").alias("title"),
                    F.get(F.col("item.track.artists"), 0)["name"].alias("artist")))


def tracks_with_times(snapshots: DataFrame) -> DataFrame:
    """Tracks with their snapshot's playlist and fetched_at (the explode keeps
    them on the same row)."""
    return (snapshots.select("snapshot_id", "playlist", "fetched_at",
                             F.posexplode("items").alias("position", "item"))
            .select("snapshot_id", "playlist", "fetched_at",
                    F.col("position").cast("int").alias("position"),
                    F.col("item.track.name").alias("title"),
                    F.get(F.col("item.track.artists"), 0)["name"].alias("artist")))


def keyed_tracks(snapshots: DataFrame) -> DataFrame:
    """Tracks with non-null title and artist, keyed, with their snapshot's playlist and fetched_at."""
    return with_keys(tracks_with_times(snapshots).filter(F.col("title").isNotNull() & F.col("artist").isNotNull()))


def playlist_track_history(snapshots: DataFrame) -> DataFrame:
    """Per (playlist, title_key, artist_key): snapshots listing it, first and
    last seen, best (least) position."""
    return (keyed_tracks(snapshots).groupBy("playlist", *KEYS)
            .agg(F.countDistinct("snapshot_id").alias("snapshots"),
                 F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 F.min("position").alias("best_position")))


def playlist_churn(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: its predecessor in the playlist (by fetched_at, then
    snapshot_id) and the distinct tracks added and removed since then.

    The predecessor comes from a window over the snapshot rows (one row per
    snapshot, not per track).  Track sets are compared by joining each
    snapshot's distinct tracks with its predecessor's on the track key.
    """
    order = Window.partitionBy("playlist").orderBy("fetched_at", "snapshot_id")
    snaps = snapshots.select("snapshot_id", "playlist", "fetched_at",
                             F.lag("snapshot_id").over(order).alias("prev_snapshot_id"))
    tracks = keyed_tracks(snapshots).select("snapshot_id", *KEYS).distinct()
    cur = tracks.join(snaps.select("snapshot_id", "prev_snapshot_id"), "snapshot_id")
    prev = tracks.select(F.col("snapshot_id").alias("prev_snapshot_id"), *KEYS, F.lit(True).alias("_in_prev"))
    nxt = snaps.filter(F.col("prev_snapshot_id").isNotNull()).select(
        F.col("snapshot_id").alias("_next"), F.col("prev_snapshot_id").alias("_p"))
    added = (cur.join(prev, ["prev_snapshot_id", *KEYS], "left")
             .groupBy("snapshot_id").agg(F.count(F.when(F.col("_in_prev").isNull(), 1)).alias("added")))
    # A track of the previous snapshot that the current one lacks.
    prev_tracks = tracks.join(nxt, tracks.snapshot_id == nxt._p).select(
        F.col("_next").alias("snapshot_id"), *KEYS)
    removed = (prev_tracks.join(tracks.select("snapshot_id", *KEYS, F.lit(True).alias("_in_cur")),
                                ["snapshot_id", *KEYS], "left")
               .groupBy("snapshot_id").agg(F.count(F.when(F.col("_in_cur").isNull(), 1)).alias("removed")))
    return (snaps.join(added, "snapshot_id", "left").join(removed, "snapshot_id", "left")
            .select("snapshot_id", "playlist", "fetched_at", "prev_snapshot_id",
                    F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))


def chart_playlist_overlap(snapshots: DataFrame, accepted_chart: DataFrame) -> DataFrame:
    """Playlist track keys that match chart rows: sorted distinct chart years,
    matching chart rows and snapshots listing the track."""
    tracks = (keyed_tracks(snapshots).groupBy(*KEYS)
              .agg(F.countDistinct("snapshot_id").alias("snapshots")))
    chart = (with_keys(accepted_chart).groupBy(*KEYS)
             .agg(F.array_sort(F.collect_set("year")).alias("chart_years"),
                  F.count("*").alias("chart_rows")))
    return tracks.join(chart, KEYS).select(*KEYS, "chart_years", "chart_rows", "snapshots")
