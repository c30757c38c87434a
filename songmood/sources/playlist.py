"""Saved playlist responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songmood.sources.tables import PLAYLIST_ITEM

RESPONSE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("playlist", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(PLAYLIST_ITEM)),
])


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id; responses saved twice are identical copies."""
    return snapshots.dropDuplicates(["snapshot_id"])


def read_playlist(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, playlist, fetched_at and n_items (null tracks included;
    null when items is null) of each distinct snapshot."""
    items = F.col("items")
    return distinct_snapshots(snapshots).select(
        "snapshot_id", "playlist", "fetched_at",
        F.when(items.isNull(), F.lit(None).cast("int")).otherwise(F.size(items)).alias("n_items"),
    )


def read_playlist_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved playlist responses from JSON files, with the declared nested schema."""
    return spark.read.schema(RESPONSE_SCHEMA).json(path)
