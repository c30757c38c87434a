"""Year-keyed corpus documents: wide reads, JSON files in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songmood.sources.tables import SONG

# The chart years of the historical corpus, in the order the scoring job reads them.
HISTORICAL_YEARS = ["1962", "1968", "1969", "1970", "1990", "2000", "2002", "2008",
                    "2009", "2015", "2016", "2018", "2019", "2020", "2021", "2022"]

# Song fields in the order the wide read declares them.
WIDE_SONG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("lyrics", T.StringType()),
    T.StructField("title", T.StringType()),
])

CORPUS_MAP = T.MapType(T.StringType(), T.ArrayType(SONG))


def wide_schema(years: list[str]) -> T.StructType:
    """One song-list column per year, as the historical scoring job declares it."""
    return T.StructType([T.StructField(y, T.ArrayType(WIDE_SONG)) for y in years])


def read_corpus(docs: DataFrame, years: list[str] | None = None) -> DataFrame:
    """doc_id and one column per year: the document's list for that exact key,
    fields (artist, lyrics, title).  Missing or null keys give null."""
    years = HISTORICAL_YEARS if years is None else years

    def year_list(y: str):
        songs = F.try_element_at(F.col("corpus"), F.lit(y))
        return F.transform(songs, lambda s: F.when(s.isNotNull(), F.struct(
            s["artist"].alias("artist"), s["lyrics"].alias("lyrics"), s["title"].alias("title")
        ))).alias(y)

    return docs.select("doc_id", *[year_list(y) for y in years])


def read_corpus_json(spark: SparkSession, path: str, years: list[str] | None = None) -> DataFrame:
    """Read corpus JSON files (one object per file).

    With ``years``: a wide frame built from the year list, unlisted keys
    dropped.  Without: one row per file and key, (year, songs), the year taken
    from the JSON key so that it stays text.
    """
    if years is not None:
        return spark.read.schema(wide_schema(years)).option("multiLine", "true").json(path)
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(F.explode(F.from_json("value", CORPUS_MAP)).alias("year", "songs"))


def write_corpus_json(nested: DataFrame, path: str) -> None:
    """Write (year, songs) rows as one JSON object per year, ``{year: songs}``,
    one file in one folder per year; earlier output at ``path`` is replaced.
    Null lyrics are written as JSON null."""
    body = F.to_json(F.create_map(F.col("year"), F.col("songs")), {"ignoreNullFields": "false"})
    (nested.select(F.col("year").alias("_year"), body.alias("value"))
     .repartition("_year")
     .write.mode("overwrite").partitionBy("_year").text(path))
