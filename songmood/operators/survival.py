"""How long songs stay on playlists, by the mood of their lyrics.

Songs that are still listed have not left yet, so they count among those at
risk for as long as they have been seen and never as gone (the estimate of
Kaplan and Meier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songmood.operators.catalog import KEYS
from songmood.operators.playlist import keyed_tracks

DAY_MICROS = 86_400_000_000


def playlist_stays(snapshots: DataFrame) -> DataFrame:
    """(playlist, title_key, artist_key, days, ended): complete days between the
    first and last listing of each song, and whether the playlist's latest
    snapshot lacks it. ``snapshots`` has one row per snapshot."""
    latest = snapshots.groupBy("playlist").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("latest"))
    stays = keyed_tracks(snapshots).groupBy("playlist", *KEYS).agg(
        F.min("fetched_at").alias("first"), F.max(F.struct("fetched_at", "snapshot_id")).alias("last"))
    days = F.floor((F.unix_micros("last.fetched_at") - F.unix_micros("first")) / DAY_MICROS).cast("int")
    return stays.join(latest, "playlist").select("playlist", *KEYS, days.alias("days"), (F.col("last") != F.col("latest")).alias("ended"))


def mood(compound: Column, threshold: float = 0.05) -> Column:
    return F.when(compound >= threshold, "positive").when(compound <= -threshold, "negative").otherwise("neutral")


def survival_by_mood(stays: DataFrame, pages: DataFrame) -> DataFrame:
    """(mood, days, at_risk, ended, survival) for each length at which a stay of
    that mood ended. ``pages`` has the compound of each song with lyrics."""
    moods = pages.select(*KEYS, mood(F.col("sentiment_compound")).alias("mood"))
    lengths = stays.join(moods, KEYS).groupBy("mood", "days").agg(F.count("*").alias("stays"), F.count_if("ended").alias("ended"))
    # One row per mood and number of days from here on.
    longer, shorter = Window.partitionBy("mood").orderBy(F.desc("days")), Window.partitionBy("mood").orderBy("days")
    at_risk = lengths.select("mood", "days", F.sum("stays").over(longer).alias("at_risk"), "ended").filter("ended > 0")
    return at_risk.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
