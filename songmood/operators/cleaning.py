"""Lyrics pages to scoring text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import clean_text, has_text


def drop_missing_lyrics(df: DataFrame, raw: str = "raw_lyrics") -> DataFrame:
    """Rows whose ``raw`` text is neither null nor empty.  Runs before
    cleaning, so white-space-only and header-only pages stay."""
    return df.filter(has_text(F.col(raw)))


def clean_lyrics(df: DataFrame, raw: str = "raw_lyrics", out: str = "lyrics") -> DataFrame:
    """Kept pages with ``out`` = the page minus its header line, lines joined
    by spaces and section tags removed; ``raw`` is dropped."""
    return drop_missing_lyrics(df, raw).withColumn(out, clean_text(F.col(raw))).drop(raw)
