"""Valence lexicon: one valence per token from the lexicon's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TSV_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
    T.StructField("ratings", T.StringType()),
])


def read_lexicon(lines: DataFrame) -> DataFrame:
    """(token, valence): lines with null mean dropped; per exact token the
    line with the greatest line_no wins, as a later line redefines it."""
    return (lines.filter(F.col("mean").isNotNull())
            .groupBy("token")
            .agg(F.max_by("mean", "line_no").alias("valence")))


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Lexicon lines from a tab-separated file (token, mean, sd, ratings).

    ``line_no`` follows line order within the file.  Quotes are not special,
    since tokens include emoticons such as ``:"``.
    """
    raw = (spark.read.schema(TSV_SCHEMA).option("sep", "\t").option("quote", "")
           .option("header", "false").csv(path))
    return raw.select((F.monotonically_increasing_id() + 1).alias("line_no"), "token", "mean", "sd",
                      F.split("ratings", r"[\[\], ]+").alias("_r")).select(
        "line_no", "token", "mean", "sd",
        F.transform(F.filter("_r", lambda x: x != ""), lambda x: x.cast("int")).alias("ratings"))


def lexicon_conflicts(lines: DataFrame) -> DataFrame:
    """Tokens defined on two or more lines (null means ignored): lines,
    distinct_means, first_mean (least line_no) and last_mean (greatest)."""
    return (lines.filter(F.col("mean").isNotNull())
            .groupBy("token")
            .agg(F.count("*").alias("lines"),
                 F.countDistinct("mean").alias("distinct_means"),
                 F.min_by("mean", "line_no").alias("first_mean"),
                 F.max_by("mean", "line_no").alias("last_mean"))
            .filter(F.col("lines") >= 2))
