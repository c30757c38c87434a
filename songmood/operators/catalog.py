"""Lyrics catalog: one page per normalized key, lookups and key conflicts.

Keys are built with ``match_key`` so that case, punctuation and spacing do
not matter.  Reducing the catalog to one page per key before the lookup
join guarantees the join cannot multiply chart rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import has_text, main_artist, match_key

KEYS = ["title_key", "artist_key"]


def with_keys(df: DataFrame, title: str = "title", artist: str = "artist") -> DataFrame:
    return df.withColumn("title_key", match_key(F.col(title))).withColumn("artist_key", match_key(F.col(artist)))


def song_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with the keys of title and main artist; those without both are left out."""
    keyed = with_keys(rows.withColumn("artist", main_artist(F.col("artist"))))
    return keyed.filter((F.col("title_key") != "") & (F.col("artist_key") != ""))


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One page per (title_key, artist_key): the longest raw_lyrics (null
    shortest), then the greatest text in code-point order, then the least
    lyric_id.  ``pages`` counts the key's rows.

    One aggregate: the winner is the max of an ordering struct, computed
    with map-side partial aggregation, so a key with many pages adds no skew.
    """
    raw = F.col("raw_lyrics")
    order = F.struct(
        F.coalesce(F.char_length(raw), F.lit(-1)).alias("len"),
        raw.alias("raw"),
        (-F.col("lyric_id")).alias("neg_id"),
        F.col("lyric_id"), F.col("title"), F.col("artist"),
    )
    return (with_keys(catalog).groupBy(*KEYS)
            .agg(F.max(order).alias("w"), F.count("*").alias("pages"))
            .select(*KEYS, "w.lyric_id", "w.title", "w.artist", F.col("w.raw").alias("raw_lyrics"), "pages"))


def attach_lyrics(accepted_chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each accepted chart row with the lyric_id and raw_lyrics of the page
    whose keys equal its own, or nulls; keeps the chart's spelling and row count."""
    pages = dedupe_catalog(catalog).select(*KEYS, "lyric_id", "raw_lyrics")
    return with_keys(accepted_chart).join(pages, KEYS, "left").drop(*KEYS)


def catalog_key_conflicts(catalog: DataFrame) -> DataFrame:
    """Key pairs with two or more pages and how far the pages disagree."""
    raw = F.col("raw_lyrics")
    return (with_keys(catalog).groupBy(*KEYS)
            .agg(F.count("*").alias("pages"),
                 F.countDistinct(raw).alias("distinct_texts"),
                 F.count(F.when(~has_text(raw) | raw.isNull(), 1)).alias("null_or_empty"),
                 F.min("lyric_id").alias("min_lyric_id"),
                 F.max("lyric_id").alias("max_lyric_id"))
            .filter(F.col("pages") >= 2))


def unify_songs(listings: dict[str, DataFrame]) -> DataFrame:
    """One row per title and main artist over all sources: how often each source
    lists the song, in a column of the source's name, and how many different
    artist credits it has. Listings without a title or an artist are left out.

    Equal credits are counted first, before the shuffle, so a song that is listed
    a million times is a few rows by then."""
    rows = reduce(DataFrame.unionByName, (df.select("title", "artist", F.lit(name).alias("source")) for name, df in listings.items()))
    by_credit = song_keys(rows.withColumn("credit", match_key(F.col("artist")))).groupBy(*KEYS, "credit").agg(
        *(F.count(F.when(F.col("source") == name, 1)).alias(name) for name in listings))
    return by_credit.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in listings), F.count("*").alias("credits"))
