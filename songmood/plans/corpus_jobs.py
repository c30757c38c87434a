"""Jobs over the year-keyed corpus: build, write, read, analyze, publish, refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songmood.functions.text import clean_text, has_text
from songmood.operators import corpus as corp
from songmood.operators.catalog import KEYS, attach_lyrics, with_keys
from songmood.operators.chart import accepted_rows
from songmood.operators.playlist import playlist_tracks
from songmood.operators.sentiment import SCORE_COLUMNS, with_scores
from songmood.operators.trends import sentiment_summary
from songmood.plans.chart_jobs import quarantine, scored_pages
from songmood.plans.inputs import Inputs
from songmood.session import output_dir, source_tag
from songmood.sources.chart import read_chart
from songmood.sources.corpus import HISTORICAL_YEARS, read_corpus_json, write_corpus_json
from songmood.sources.corpus import read_corpus as wide_corpus
from songmood.sources.merged_table import MergedTable
from songmood.sources.playlist import distinct_snapshots
from songmood.sources.search_index import index_name, index_options, read_bulk_documents
from songmood.sources.search_index import write_search_index as write_documents

CORPUS_INDEX = "lyrics_sentiment"

DOC_SCHEMA = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("lyrics", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS],
])


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One song-list column per historical year for each corpus document."""
    return wide_corpus(Inputs(spark, root).table("corpus_docs"), HISTORICAL_YEARS)


def unpivot_years(spark: SparkSession, root: str) -> DataFrame:
    return corp.unpivot_years(Inputs(spark, root).table("corpus_docs"))


def explode_songs(spark: SparkSession, root: str) -> DataFrame:
    return corp.explode_songs(Inputs(spark, root).table("corpus_docs"))


def nest_by_year(spark: SparkSession, root: str) -> DataFrame:
    return corp.nest_by_year(explode_songs(spark, root), ["doc_id", "position"])


def corpus_duplicate_songs(spark: SparkSession, root: str) -> DataFrame:
    return corp.corpus_duplicate_songs(explode_songs(spark, root))


def corpus_songs(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Surviving chart rows with cleaned lyrics: entry_id, year, title, artist, lyrics."""
    attached = attach_lyrics(accepted_rows(chart), catalog)
    return attached.filter(has_text(F.col("raw_lyrics"))).select(
        "entry_id", "year", "title", "artist", clean_text(F.col("raw_lyrics")).alias("lyrics"))


def _built_corpus(spark: SparkSession, root: str, folder: str) -> DataFrame:
    inp = Inputs(spark, root)
    tag = source_tag(root)
    chart = read_chart(inp.table("chart_entries"))
    quarantine(chart, tag)
    nested = corp.nest_by_year(corpus_songs(chart, inp.table("lyrics_catalog")), ["entry_id"])
    path = output_dir(spark, folder, tag)
    write_corpus_json(nested, path)
    return read_corpus_json(spark, path)


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Chart and catalog to a cleaned year-keyed corpus, written as one JSON
    object per year (replacing earlier output) and returned as read back."""
    return _built_corpus(spark, root, "corpus")


def write_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The built corpus written as JSON files and read back unchanged."""
    return _built_corpus(spark, root, "corpus_files")


def scored_corpus(inp: Inputs) -> DataFrame:
    """Every corpus song element with its four scores."""
    songs = corp.explode_songs(inp.table("corpus_docs"))
    return with_scores(songs, inp.lexicon, inp.rules, ["doc_id", "year", "position"], "lyrics").select(
        "doc_id", "year", "position", "title", "artist", "lyrics", *SCORE_COLUMNS)


def _documents(scored: DataFrame) -> DataFrame:
    key = F.concat_ws("-", F.col("doc_id").cast("string"), F.col("year"), F.col("position").cast("string"))
    return scored.select(key.alias("doc_key"), "year", "title", "artist", "lyrics", *SCORE_COLUMNS)


def _publish(spark: SparkSession, docs: DataFrame, id_col: str, folder: str, tag: str) -> str:
    bulk = output_dir(spark, "search_index", folder, tag)
    write_documents(docs, id_col, index_name(spark, CORPUS_INDEX), bulk, index_options(spark))
    return bulk


def analyze_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Score every corpus song and publish one search document per row,
    keyed doc_id-year-position so that a rerun replaces documents."""
    inp = Inputs(spark, root)
    scored = scored_corpus(inp)
    tag = source_tag(root)
    path = output_dir(spark, "scored_corpus", tag)
    scored.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    _publish(spark, _documents(result), "doc_key", "corpus", tag)
    return result


def write_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The scored corpus as search documents with stable ids, read back."""
    inp = Inputs(spark, root)
    bulk = _publish(spark, _documents(scored_corpus(inp)), "doc_key", "corpus_docs", source_tag(root))
    return read_bulk_documents(spark, bulk, DOC_SCHEMA, "doc_key")


def sentiment_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean scores per corpus year over songs with lyrics."""
    scored = scored_corpus(Inputs(spark, root)).filter(F.col("sentiment_compound").isNotNull())
    return sentiment_summary(scored, "year")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each playlist's latest distinct snapshot (greatest fetched_at, then snapshot_id)."""
    snaps = distinct_snapshots(snapshots)
    latest = snaps.groupBy("playlist").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("m")).select(
        F.col("m.snapshot_id").alias("snapshot_id"))
    return snaps.join(latest, "snapshot_id", "left_semi")


def song_key() -> Column:
    """Identifies a song of the history by its year, title and artist, nulls included."""
    return F.sha2(F.to_json(F.struct("year", "title", "artist")), 256)


def listed_songs(inp: Inputs) -> DataFrame:
    """Corpus songs, one per (year, title, artist): greatest doc_id, then least position."""
    songs = corp.explode_songs(inp.table("corpus_docs"))
    order = F.struct(F.col("doc_id"), (-F.col("position")).alias("neg_pos"))
    best = F.max_by(F.struct("doc_id", "position", "lyrics"), order).alias("b")
    return songs.groupBy("year", "title", "artist").agg(best).select("year", "title", "artist", "b.*")


def current_tracks(inp: Inputs, year: str = "2023") -> DataFrame:
    """Distinct songs of each playlist's latest snapshot, keyed and stamped with ``year``."""
    tracks = playlist_tracks(latest_snapshots(inp.table("playlist_snapshots")))
    tracks = with_keys(tracks.filter(F.col("title").isNotNull() & F.col("artist").isNotNull()))
    return tracks.select(F.lit(year).alias("year"), "title", "artist", *KEYS).distinct()


def scored_tracks(inp: Inputs, tracks: DataFrame) -> DataFrame:
    """The tracks that have a lyrics page, with its text and scores."""
    pages = scored_pages(inp, tracks).select(*KEYS, "lyrics", *SCORE_COLUMNS)
    return tracks.join(pages, KEYS).select("year", "title", "artist", "lyrics", *SCORE_COLUMNS)


HISTORY = ("song string, year string, title string, artist string, lyrics string, "
           + ", ".join(f"{c} double" for c in SCORE_COLUMNS) + ", source string, doc_id long")


def song_history(inp: Inputs) -> MergedTable:
    """The kept history of a tables folder. Scores of another lexicon or other
    rules are kept apart."""
    return MergedTable(inp.spark, output_dir(inp.spark, "song_history", source_tag(inp.root), inp.scoring_tag()), HISTORY, "song")


def refresh_current(spark: SparkSession, root: str, year: str = "2023", history: DataFrame | None = None) -> DataFrame:
    """The scored history of corpus songs, with the current playlist songs that it lacks.

    The history is a table that the next session finds. A refresh scores only
    corpus songs that are new or listed anew and playlist songs that are
    absent, and rewrites only their buckets; a rerun with the same inputs
    changes nothing. Playlist songs are published to the search index.

    With ``history``, a table that an earlier refresh returned, the absent
    playlist songs are added to it instead, and the kept table isn't touched.
    """
    inp, song = Inputs(spark, root), ["year", "title", "artist"]
    tracks = current_tracks(inp, year)
    if history is not None:
        known = history.withColumn("source", F.lit("history"))
        added = scored_tracks(inp, tracks.join(known.select(song), song, "left_anti")).withColumn("source", F.lit("playlist")).checkpoint()
        _publish_songs(spark, added.withColumn("song", song_key()), source_tag(root))
        return known.unionByName(added)
    kept = song_history(inp)
    before = kept.read().select("song", F.col("doc_id").alias("had_doc_id"), F.xxhash64("lyrics").alias("had_lyrics"))
    listed = listed_songs(inp).withColumn("song", song_key())
    same = F.col("doc_id").eqNullSafe(F.col("had_doc_id")) & (F.xxhash64("lyrics") == F.col("had_lyrics"))
    fresh = listed.join(before, "song", "left").filter(~F.coalesce(same, F.lit(False))).drop("had_doc_id", "had_lyrics").checkpoint()
    if not fresh.isEmpty():
        kept.merge(with_scores(fresh, inp.lexicon, inp.rules, "song", "lyrics").withColumn("source", F.lit("history")))
    absent = tracks.withColumn("song", song_key()).join(kept.read().select("song"), "song", "left_anti").drop("song").checkpoint()
    if not absent.isEmpty():
        added = scored_tracks(inp, absent).withColumns({"song": song_key(), "source": F.lit("playlist"), "doc_id": F.lit(None).cast("long")})
        if kept.merge(added):
            _publish_songs(spark, kept.read().filter(F.col("source") == "playlist"), source_tag(root))
    return kept.read().select(*song, "lyrics", *SCORE_COLUMNS, "source")


def _publish_songs(spark: SparkSession, songs: DataFrame, tag: str) -> None:
    docs = songs.select(F.col("song").alias("doc_key"), "year", "title", "artist", "lyrics", *SCORE_COLUMNS)
    _publish(spark, docs, "doc_key", "refresh", tag)
