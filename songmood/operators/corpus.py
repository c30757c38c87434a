"""Corpus reshaping: year keys to rows, songs to rows and back to year lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_years(docs: DataFrame) -> DataFrame:
    """(doc_id, year, songs): one row per map entry, null and empty lists kept."""
    return docs.select("doc_id", F.explode("corpus").alias("year", "songs"))


def explode_songs(docs: DataFrame) -> DataFrame:
    """(doc_id, year, position, title, artist, lyrics): one row per list
    element, in list order; null and empty lists give no rows."""
    return (unpivot_years(docs)
            .select("doc_id", "year", F.posexplode("songs").alias("position", "s"))
            .select("doc_id", "year", F.col("position").cast("int").alias("position"),
                    F.col("s.title").alias("title"), F.col("s.artist").alias("artist"),
                    F.col("s.lyrics").alias("lyrics")))


def nest_by_year(songs: DataFrame, order_by: list[str]) -> DataFrame:
    """(year, songs): each year's (title, artist, lyrics) structs ordered by
    ``order_by``; duplicates and nulls stay.

    A year's list is one row by design (the year-keyed interchange shape),
    so its size is that of the year's songs; large jobs keep the long form.
    """
    order = F.struct(*[F.col(c) for c in order_by]).alias("o")
    song = F.struct(F.col("title"), F.col("artist"), F.col("lyrics")).alias("s")
    return (songs.groupBy("year")
            .agg(F.array_sort(F.collect_list(F.struct(order, song))).alias("_l"))
            .select("year", F.transform("_l", lambda x: x["s"]).alias("songs")))


def corpus_duplicate_songs(exploded: DataFrame) -> DataFrame:
    """(year, title, artist) listed two or more times across documents."""
    return (exploded.filter(F.col("title").isNotNull() & F.col("artist").isNotNull())
            .groupBy("year", "title", "artist")
            .agg(F.count("*").alias("listings"),
                 F.countDistinct("doc_id").alias("documents"),
                 F.countDistinct("lyrics").alias("lyrics_versions"),
                 F.count(F.when(F.col("lyrics").isNull(), 1)).alias("null_lyrics"))
            .filter(F.col("listings") >= 2))
