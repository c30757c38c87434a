"""Jobs over saved playlist snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.operators import playlist as pl
from songmood.operators.catalog import KEYS
from songmood.operators.chart import accepted_rows
from songmood.operators.survival import playlist_stays, survival_by_mood
from songmood.operators.trends import mean_of
from songmood.plans.chart_jobs import page_scores
from songmood.plans.inputs import Inputs
from songmood.sources.chart import read_chart
from songmood.sources.playlist import distinct_snapshots
from songmood.sources.playlist import read_playlist as playlist_rows


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return distinct_snapshots(Inputs(spark, root).table("playlist_snapshots"))


def read_playlist(spark: SparkSession, root: str) -> DataFrame:
    return playlist_rows(Inputs(spark, root).table("playlist_snapshots"))


def playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    return pl.playlist_tracks(_snapshots(spark, root))


def playlist_track_history(spark: SparkSession, root: str) -> DataFrame:
    return pl.playlist_track_history(_snapshots(spark, root))


def playlist_churn(spark: SparkSession, root: str) -> DataFrame:
    return pl.playlist_churn(_snapshots(spark, root))


def chart_playlist_overlap(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    chart = accepted_rows(read_chart(inp.table("chart_entries")))
    return pl.chart_playlist_overlap(_snapshots(spark, root), chart)


def playlist_sentiment_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct snapshot: items, scored items and their mean compound."""
    inp = Inputs(spark, root)
    snaps = _snapshots(spark, root)
    tracks = pl.keyed_tracks(snaps)
    pages = page_scores(inp, tracks).select(*KEYS, "sentiment_compound")
    scored = (tracks.join(pages, KEYS)
              .groupBy("snapshot_id").agg(F.count("*").alias("n_scored"),
                                          mean_of("sentiment_compound", 4).alias("avg_compound")))
    items = F.col("items")
    return (snaps.select("snapshot_id", "playlist", "fetched_at",
                         F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int").alias("n_items"))
            .join(scored, "snapshot_id", "left")
            .select("snapshot_id", "playlist", "fetched_at", "n_items",
                    F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "avg_compound"))


def playlist_survival_by_mood(spark: SparkSession, root: str) -> DataFrame:
    """Share of songs still on their playlist after so many days, by mood."""
    inp = Inputs(spark, root)
    stays = playlist_stays(_snapshots(spark, root)).checkpoint()
    return survival_by_mood(stays, page_scores(inp, stays))
