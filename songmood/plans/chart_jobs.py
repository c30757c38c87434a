"""Jobs over charted songs: the yearly report and its companions.

A chart song is an accepted chart row whose looked-up lyrics page has text.
Plan: the catalog is shuffled once to keep one page per match key; pages
are cleaned and scored while still clustered by that key (no further
shuffle); the chart rows are shuffled once by the same key to meet them.
Per-year results then aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.functions.text import clean_text, has_text
from songmood.operators import eras, intervals, profile, trends, vocabulary
from songmood.operators.catalog import KEYS, dedupe_catalog, with_keys
from songmood.operators.chart import accepted_rows, rejected_rows, repeat_chart_songs as repeats
from songmood.operators.chart import split_bad_rows as flag_bad_rows
from songmood.operators.common import broadcast_if_small
from songmood.operators.sentiment import SCORE_COLUMNS, score_texts
from songmood.operators.similarity import similar_pages
from songmood.plans.inputs import Inputs
from songmood.session import output_dir, source_tag
from songmood.sources.chart import read_chart as typed_chart


def usable_pages(inp: Inputs, wanted: DataFrame | None = None) -> DataFrame:
    """One page per match key with non-empty text, cleaned: KEYS, lyric_id, lyrics.

    ``wanted`` (with the columns KEYS) limits the catalog to its keys before
    pages are compared, cleaned and scored."""
    catalog = inp.table("lyrics_catalog")
    if wanted is not None:
        catalog = with_keys(catalog).join(broadcast_if_small(wanted.select(*KEYS).distinct()), KEYS, "left_semi")
    pages = dedupe_catalog(catalog).filter(has_text(F.col("raw_lyrics")))
    return pages.select(*KEYS, "lyric_id", clean_text(F.col("raw_lyrics")).alias("lyrics"))


def page_scores(inp: Inputs, wanted: DataFrame | None = None) -> DataFrame:
    """KEYS, lyric_id and the four scores of each usable page.

    The pages are scored where the dedupe left them (clustered by match
    key); lyric_id rides along in the key, as one key has one page."""
    return score_texts(usable_pages(inp, wanted), inp.lexicon, inp.rules, [*KEYS, "lyric_id"], "lyrics", partition=False)


def scored_pages(inp: Inputs, wanted: DataFrame | None = None) -> DataFrame:
    """Usable pages with their lyrics and scores (for jobs that keep the text)."""
    return usable_pages(inp, wanted).join(page_scores(inp, wanted).drop("lyric_id"), KEYS)


def accepted_chart(inp: Inputs) -> DataFrame:
    return with_keys(accepted_rows(typed_chart(inp.table("chart_entries"))))


def chart_rows_with_lyrics(inp: Inputs) -> DataFrame:
    """Accepted chart rows that have a usable page: entry_id, region, year, title, artist, KEYS."""
    return accepted_chart(inp).join(usable_pages(inp).select(*KEYS), KEYS)


def chart_songs(inp: Inputs) -> DataFrame:
    """Chart songs with their page's scores: entry_id, region, year, title,
    artist, lyric_id and the four score columns (one row per chart row)."""
    scored = page_scores(inp)
    return accepted_chart(inp).join(scored, KEYS).select(
        "entry_id", "region", "year", "title", "artist", "lyric_id", *SCORE_COLUMNS)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine(chart: DataFrame, tag: str) -> None:
    """Write the rejected rows of typed chart rows, with their reason, to the quarantine table."""
    rejected_rows(chart).write.mode("overwrite").parquet(output_dir(chart.sparkSession, "quarantine", "chart_entries", tag))


def yearly_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment of charted songs per chart year, from the raw tables.

    Rejected chart rows are written with their reason to a quarantine
    table; the report is written as a table and returned as read back.
    """
    inp = Inputs(spark, root)
    tag = source_tag(root)
    quarantine(typed_chart(inp.table("chart_entries")), tag)
    report = trends.sentiment_summary(chart_songs(inp), "year")
    return _write_table(report, output_dir(spark, "reports", "yearly_sentiment", tag))


def split_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every chart row with accepted and reason; rejected rows also go to quarantine."""
    chart = typed_chart(Inputs(spark, root).table("chart_entries"))
    quarantine(chart, source_tag(root))
    return flag_bad_rows(chart).select("entry_id", "year", "title", "artist", "accepted", "reason")


def read_chart(spark: SparkSession, root: str) -> DataFrame:
    """Typed chart rows."""
    return typed_chart(Inputs(spark, root).table("chart_entries"))


def repeat_chart_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs charting in more than one year."""
    return repeats(accepted_rows(typed_chart(Inputs(spark, root).table("chart_entries"))))


def lyrics_lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per chart year: rows, rejected, matched a page, matched with usable text."""
    inp = Inputs(spark, root)
    rows = with_keys(flag_bad_rows(typed_chart(inp.table("chart_entries"))))
    pages = dedupe_catalog(inp.table("lyrics_catalog")).select(
        *KEYS, F.lit(True).alias("_found"), has_text(F.col("raw_lyrics")).alias("_usable"))
    j = rows.join(pages, KEYS, "left")
    ok, found = F.col("accepted"), F.col("_found").isNotNull()
    return j.groupBy("year").agg(
        F.count("*").alias("chart_rows"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.count(F.when(ok & found, 1)).alias("matched"),
        F.count(F.when(ok & found & F.col("_usable"), 1)).alias("with_lyrics"))


def sentiment_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return trends.sentiment_by_decade(chart_songs(Inputs(spark, root)))


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether charted songs turned more positive over the years, by region and overall."""
    return trends.sentiment_trend(chart_songs(Inputs(spark, root)))


def sentiment_by_chart_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each year's biggest hits next to that of lower-ranked songs."""
    inp = Inputs(spark, root)
    return trends.sentiment_by_chart_rank(chart_songs(inp), typed_chart(inp.table("chart_entries")))


def decade_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent lexicon words in charted lyrics of each decade."""
    inp = Inputs(spark, root)
    return vocabulary.decade_top_words(accepted_chart(inp), usable_pages(inp), KEYS, inp.lexicon)


def sentiment_arc_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """How sentiment moves from the beginning of charted songs to their end, by decade."""
    inp = Inputs(spark, root)
    songs = accepted_chart(inp)
    return profile.sentiment_arc_by_decade(songs, usable_pages(inp, songs), KEYS, inp.lexicon, inp.rules)


def recover_missing_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """The most similar lyrics page for charted songs that the exact lookup misses."""
    inp = Inputs(spark, root)
    return similar_pages(accepted_chart(inp), dedupe_catalog(inp.table("lyrics_catalog")))


def section_sentiment_by_tag_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment of charted choruses, verses and bridges per chart year."""
    inp = Inputs(spark, root)
    songs = accepted_chart(inp).join(usable_pages(inp).select(*KEYS, "lyric_id"), KEYS).select("year", "lyric_id")
    catalog = inp.table("lyrics_catalog").join(songs.select("lyric_id").distinct(), "lyric_id", "left_semi")
    return profile.section_sentiment_by_tag_and_year(songs, profile.section_sentiment(catalog, inp.lexicon, inp.rules))


def sentiment_change_by_year(spark: SparkSession, root: str) -> DataFrame:
    report = trends.sentiment_summary(chart_songs(Inputs(spark, root)), "year")
    return trends.sentiment_change_by_year(report)


def rolling_sentiment_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_sentiment_by_year(chart_songs(Inputs(spark, root)))


def region_sentiment_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.compound_summary(chart_songs(Inputs(spark, root)), "region", "year")


def top_songs_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_songs_by_sentiment(chart_songs(Inputs(spark, root)))


def artist_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.artist_sentiment_summary(chart_songs(Inputs(spark, root)))


def artist_year_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return trends.artist_year_sentiment(chart_songs(Inputs(spark, root)))


def sentiment_class_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.sentiment_class_counts_by_year(chart_songs(Inputs(spark, root)))


def compound_histogram_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.compound_histogram_by_year(chart_songs(Inputs(spark, root)))


def approx_compound_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_compound_quantiles_by_year(chart_songs(Inputs(spark, root)))


def lyrics_length_by_year(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return vocabulary.lyrics_length_by_year(chart_rows_with_lyrics(inp), usable_pages(inp), KEYS)


def word_frequency_by_year(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return vocabulary.word_frequency_by_year(accepted_chart(inp), usable_pages(inp), KEYS, inp.lexicon)


def top_words_by_year(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return vocabulary.top_words_by_year(word_frequency_by_year(spark, root), inp.lexicon)


def lexicon_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return vocabulary.lexicon_coverage_by_year(accepted_chart(inp), usable_pages(inp), KEYS, inp.lexicon)


def modifier_usage_by_year(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return vocabulary.modifier_usage_by_year(accepted_chart(inp), usable_pages(inp), KEYS,
                                             inp.table("rule_terms"))


def approx_distinct_words_by_year(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return vocabulary.approx_distinct_words_by_year(chart_rows_with_lyrics(inp), usable_pages(inp), KEYS)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent tokens over every cleaned catalog page (estimated)."""
    from songmood.operators.cleaning import clean_lyrics

    return vocabulary.approx_top_words(clean_lyrics(Inputs(spark, root).table("lyrics_catalog")))


def word_sentiment_contribution_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per chart year, how much each word adds to or takes from the songs' valence."""
    inp = Inputs(spark, root)
    return vocabulary.word_sentiment_contribution_by_year(
        accepted_chart(inp), usable_pages(inp), KEYS, inp.lexicon, inp.rules)


def release_vs_chart_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per artist credit key: new releases from the release stream next to the
    artist's charted songs (counts and mean compounds); artists in either."""
    from songmood.functions.text import match_key
    from songmood.streaming.releases import score_stream

    releases = (score_stream(spark, root).filter(F.col("sentiment_compound").isNotNull())
                .withColumn("artist_key", match_key(F.col("artist")))
                .groupBy("artist_key").agg(F.count("*").alias("n_releases"),
                                           trends.mean_of("sentiment_compound", 4).alias("release_avg_compound")))
    charted = (chart_songs(Inputs(spark, root)).withColumn("artist_key", match_key(F.col("artist")))
               .groupBy("artist_key").agg(F.count("*").alias("n_chart_songs"),
                                          trends.mean_of("sentiment_compound", 4).alias("chart_avg_compound")))
    return (releases.join(charted, "artist_key", "full")
            .select("artist_key", F.coalesce("n_releases", F.lit(0)).alias("n_releases"), "release_avg_compound",
                    F.coalesce("n_chart_songs", F.lit(0)).alias("n_chart_songs"), "chart_avg_compound"))


def sentiment_eras(spark: SparkSession, root: str) -> DataFrame:
    """Eras of steady sentiment of each region's and each artist's charted songs."""
    return eras.sentiment_eras(chart_songs(Inputs(spark, root)))


def yearly_sentiment_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each chart year's mean sentiment with its 95 % bootstrap interval."""
    return intervals.yearly_sentiment_intervals(chart_songs(Inputs(spark, root)))


def shared_decade_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Words that the charted songs of any two decades have in common. The years'
    sketches are kept as a table, so pairs never reread lyrics."""
    inp = Inputs(spark, root)
    sketches = vocabulary.vocabulary_sketches(chart_rows_with_lyrics(inp), usable_pages(inp), KEYS)
    return vocabulary.shared_decade_vocabulary(_write_table(sketches, output_dir(spark, "vocabulary_sketches", source_tag(root))))
