"""The historical job from source files: charts and a lexicon in, scored songs out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.operators.chart import song_id
from songmood.operators.common import broadcast_if_small
from songmood.operators.corpus import nest_by_year
from songmood.operators.sentiment import SCORE_COLUMNS, RuleVocabulary, with_scores
from songmood.plans.chart_jobs import quarantine
from songmood.plans.corpus_jobs import corpus_songs
from songmood.session import output_dir, source_tag
from songmood.sources.chart import read_chart_csv
from songmood.sources.corpus import read_corpus_json, write_corpus_json
from songmood.sources.lexicon import read_lexicon, read_lexicon_tsv
from songmood.sources.search_index import index_name, index_options, write_search_index


def score_historical_charts(chart_csv: str, lexicon_tsv: str, catalog: DataFrame, rule_terms: DataFrame) -> DataFrame:
    """One row per distinct (year, title, artist) of the charts that has lyrics:
    listings, lyrics and the four scores.

    Rejected chart lines go to the quarantine table.  The songs are written as
    a year-keyed JSON corpus and scored as read back from it; the scored songs
    are published as search documents.
    """
    spark, tag = catalog.sparkSession, source_tag(chart_csv)
    chart = read_chart_csv(spark, chart_csv)
    quarantine(chart, tag)
    corpus = output_dir(spark, "historical_corpus", tag)
    write_corpus_json(nest_by_year(corpus_songs(chart, catalog), ["entry_id"]), corpus)

    listed = read_corpus_json(spark, corpus).select("year", F.explode("songs").alias("s")).select("year", "s.*")
    songs = (listed.groupBy("year", "title", "artist").agg(F.count("*").alias("listings"), F.max("lyrics").alias("lyrics"))
             .withColumn("song_id", song_id(F.col("year"), F.col("title"), F.col("artist"))))
    lexicon = broadcast_if_small(read_lexicon(read_lexicon_tsv(spark, lexicon_tsv)))
    scored = with_scores(songs, lexicon, RuleVocabulary.from_table(rule_terms), "song_id", "lyrics")
    path = output_dir(spark, "historical_scores", tag)
    scored.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    write_search_index(result, "song_id", index_name(spark), output_dir(spark, "search_index", "historical", tag), index_options(spark))
    return result.select("year", "title", "artist", "listings", "lyrics", *SCORE_COLUMNS)
