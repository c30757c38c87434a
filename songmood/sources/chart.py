"""Chart listings: typed rows from the chart table or from headerless CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

CSV_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("extra", T.StringType()),
])


def trim_space(c: Column) -> Column:
    """``c`` without surrounding white space; null stays null."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def unwrap_quotes(title: Column) -> Column:
    """Remove one pair of wrapping apostrophes from a title of two or more
    characters that starts and ends with one; inner apostrophes stay."""
    wrapped = (F.char_length(title) >= 2) & title.startswith("'") & title.endswith("'")
    return F.when(wrapped, title.substr(F.lit(2), F.char_length(title) - 2)).otherwise(title)


def read_chart(entries: DataFrame) -> DataFrame:
    """Typed chart rows: entry_id, region, year (trimmed), title (unwrapped), artist.

    Repeats are kept and nothing is rejected; the extra field is dropped.
    """
    return entries.select(
        "entry_id",
        "region",
        trim_space(F.col("year")).alias("year"),
        unwrap_quotes(F.col("title")).alias("title"),
        "artist",
    )


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless chart CSV read by position (year, title, artist; a fourth
    field is ignored).  The reader strips a byte-order mark and handles CRLF.

    ``entry_id`` follows line order within each file; ``region`` is null as
    the files carry none.
    """
    raw = (spark.read.schema(CSV_SCHEMA)
           .option("header", "false").option("mode", "PERMISSIVE").option("encoding", "UTF-8")
           .option("escape", '"')
           .csv(path))
    return read_chart(raw.select(
        F.monotonically_increasing_id().alias("entry_id"),
        F.lit(None).cast("string").alias("region"),
        "year", "title", "artist", "extra",
    ))
