"""Chart rows: quarantine of unusable rows, song ids and repeat charting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import has_text
from songmood.operators.catalog import KEYS, with_keys


def split_bad_rows(chart: DataFrame) -> DataFrame:
    """Chart rows with ``accepted`` and ``reason``: the first of 'missing
    year', 'missing title', 'missing artist' whose field is null or empty.
    White-space-only fields are not empty; extra fields never reject."""
    reason = (F.when(~F.coalesce(has_text(F.col("year")), F.lit(False)), F.lit("missing year"))
              .when(~F.coalesce(has_text(F.col("title")), F.lit(False)), F.lit("missing title"))
              .when(~F.coalesce(has_text(F.col("artist")), F.lit(False)), F.lit("missing artist")))
    return chart.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def accepted_rows(chart: DataFrame) -> DataFrame:
    return split_bad_rows(chart).filter("accepted").drop("accepted", "reason")


def rejected_rows(chart: DataFrame) -> DataFrame:
    return split_bad_rows(chart).filter(~F.col("accepted")).drop("accepted")


def song_id(year, title, artist):
    """Lower-case hex SHA-256 of the compact JSON {"year":..,"title":..,"artist":..}.

    ``to_json`` writes keys in struct order without spaces and escapes only
    quote, backslash and control characters, so equal triples give equal ids
    in every run and partitioning.
    """
    doc = F.to_json(F.struct(year.alias("year"), title.alias("title"), artist.alias("artist")))
    return F.sha2(F.encode(doc, "UTF-8"), 256)


def assign_song_ids(accepted: DataFrame) -> DataFrame:
    """One row per distinct (year, title, artist) with its song_id and n_rows."""
    return (accepted.groupBy("year", "title", "artist").agg(F.count("*").alias("n_rows"))
            .select(song_id(F.col("year"), F.col("title"), F.col("artist")).alias("song_id"),
                    "year", "title", "artist", "n_rows"))


def repeat_chart_songs(accepted: DataFrame) -> DataFrame:
    """Key pairs charting in two or more distinct years: n_years, n_rows,
    first_year, last_year and the sorted distinct regions."""
    return (with_keys(accepted).groupBy(*KEYS)
            .agg(F.countDistinct("year").alias("n_years"),
                 F.count("*").alias("n_rows"),
                 F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"),
                 F.array_sort(F.collect_set("region")).alias("regions"))
            .filter(F.col("n_years") >= 2))
