"""Declared schemas of the input tables and a reader that never infers.

Each table is one Parquet file or folder named ``{name}.parquet`` under a
tables folder.  Reading with a declared schema skips inference and makes a
type change in the files fail loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONG = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("lyrics", T.StringType()),
])

ARTIST = T.StructType([T.StructField("name", T.StringType())])
TRACK = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST)),
])
PLAYLIST_ITEM = T.StructType([T.StructField("track", TRACK)])

TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "chart_entries": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]),
    "lyrics_catalog": T.StructType([
        T.StructField("lyric_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("raw_lyrics", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "playlist_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("playlist", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(PLAYLIST_ITEM)),
    ]),
    "corpus_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("corpus", T.MapType(T.StringType(), T.ArrayType(SONG))),
    ]),
    "release_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("raw_lyrics", T.StringType()),
    ]),
    "valence_lexicon": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.IntegerType())),
    ]),
    "rule_terms": TERMS,
    "more_rule_terms": TERMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
