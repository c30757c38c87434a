"""Jobs over the lyrics catalog: cleaning steps, lookups, tokens and scores.

Each job takes a session and the tables folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.functions.text import drop_header_line as header_dropped
from songmood.functions.text import flatten_lines as flattened
from songmood.functions.text import strip_section_tags as tags_stripped
from songmood.operators import catalog as cat
from songmood.operators import choruses, cleaning, copies, lexicon_growth, profile, sentiment, tokens, vocabulary
from songmood.operators.chart import accepted_rows, assign_song_ids as song_ids
from songmood.operators.corpus import explode_songs
from songmood.operators.playlist import playlist_tracks
from songmood.plans.inputs import Inputs
from songmood.sources.chart import read_chart
from songmood.sources.playlist import distinct_snapshots


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).table("lyrics_catalog")


def drop_missing_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Catalog pages the lookup found with non-empty text, before cleaning."""
    return cleaning.drop_missing_lyrics(_catalog(spark, root)).select("lyric_id", "title", "artist", "raw_lyrics")


def drop_header_line(spark: SparkSession, root: str) -> DataFrame:
    """Each page's body after its header line."""
    return _catalog(spark, root).select("lyric_id", header_dropped(F.col("raw_lyrics")).alias("body"))


def flatten_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each body on one line, line feeds replaced by spaces."""
    return _catalog(spark, root).select(
        "lyric_id", flattened(header_dropped(F.col("raw_lyrics"))).alias("flat"))


def strip_section_tags(spark: SparkSession, root: str) -> DataFrame:
    """Flattened bodies without bracketed section tags."""
    return _catalog(spark, root).select(
        "lyric_id", tags_stripped(flattened(header_dropped(F.col("raw_lyrics")))).alias("stripped"))


def clean_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Scoring text of every found, non-empty page."""
    return cleaning.clean_lyrics(_catalog(spark, root)).select("lyric_id", "title", "artist", "lyrics")


def find_choruses(spark: SparkSession, root: str) -> DataFrame:
    """The most repeated block of lines of each found, non-empty page."""
    return choruses.find_choruses(cleaning.drop_missing_lyrics(_catalog(spark, root)))


def copied_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of lyrics pages that share at least half of their three-word phrases."""
    return copies.copied_lyrics(clean_lyrics(spark, root))


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of the cleaned pages, in order."""
    return tokens.split_words(clean_lyrics(spark, root))


def sentiment_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Scored tokens of the cleaned pages, in order."""
    return tokens.sentiment_tokens(clean_lyrics(spark, root))


def dedupe_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One page per normalized title and artist."""
    return cat.dedupe_catalog(_catalog(spark, root))


def catalog_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys with several pages and how far they disagree."""
    return cat.catalog_key_conflicts(_catalog(spark, root))


def attach_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Accepted chart rows with their looked-up page (or nulls)."""
    inp = Inputs(spark, root)
    chart = accepted_rows(read_chart(inp.table("chart_entries")))
    return cat.attach_lyrics(chart, inp.table("lyrics_catalog")).select(
        "entry_id", "year", "title", "artist", "lyric_id", "raw_lyrics")


def assign_song_ids(spark: SparkSession, root: str) -> DataFrame:
    """Content-derived ids of the distinct charted songs of each year."""
    inp = Inputs(spark, root)
    return song_ids(accepted_rows(read_chart(inp.table("chart_entries"))))


def score_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned page with its four scores, all context rules applied."""
    inp = Inputs(spark, root)
    pages = clean_lyrics(spark, root)
    return sentiment.with_scores(pages, inp.lexicon, inp.rules, "lyric_id", "lyrics").select(
        "lyric_id", "title", "artist", "lyrics", *sentiment.SCORE_COLUMNS)


def score_songs_plain(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned page scored from lexicon valences alone."""
    inp = Inputs(spark, root)
    return sentiment.score_plain(clean_lyrics(spark, root), inp.lexicon, inp.rules)


def token_valence(spark: SparkSession, root: str) -> DataFrame:
    """Every token of the cleaned pages with its valence after context."""
    inp = Inputs(spark, root)
    return sentiment.token_valence(clean_lyrics(spark, root), inp.lexicon, inp.rules)


def score_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the cleaned pages scored on its own."""
    inp = Inputs(spark, root)
    return sentiment.score_words(split_words(spark, root), inp.lexicon, inp.rules)


def sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whole-song compound then each word's compound, per page."""
    inp = Inputs(spark, root)
    return profile.sentiment_profile(clean_lyrics(spark, root), inp.lexicon, inp.rules)


def profile_matrix(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """The profile of each page as one row of width + 1 columns."""
    return profile.profile_matrix(sentiment_profile(spark, root), width)


def section_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Compound of each tagged section of each found page."""
    inp = Inputs(spark, root)
    pages = cleaning.drop_missing_lyrics(inp.table("lyrics_catalog"))
    return profile.section_sentiment(pages, inp.lexicon, inp.rules)


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """One valence per lexicon token, the last definition winning."""
    from songmood.sources.lexicon import read_lexicon as reduce_lines

    return reduce_lines(Inputs(spark, root).table("valence_lexicon"))


def lexicon_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon tokens defined on more than one line."""
    from songmood.sources.lexicon import lexicon_conflicts as conflicts

    return conflicts(Inputs(spark, root).table("valence_lexicon"))


def section_tag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean compound per section kind (chorus, verse, bridge ...) over all found pages."""
    return profile.section_tag_sentiment(section_sentiment(spark, root))


def lexicon_gap_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of the cleaned pages that the lexicon lacks, and how positive the words around them are."""
    inp = Inputs(spark, root)
    return vocabulary.lexicon_gap_words(clean_lyrics(spark, root), inp.lexicon, inp.table("rule_terms"))


def extend_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """A valence for the words that the lexicon lacks, from the words they stand near."""
    inp = Inputs(spark, root)
    return lexicon_growth.extend_lexicon(clean_lyrics(spark, root), inp.lexicon, inp.table("rule_terms"))


def rule_terms_at_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned page scored with a large further rule vocabulary, and how
    often its terms occur there."""
    inp = Inputs(spark, root)
    added = sentiment.further_terms(inp.table("more_rule_terms"), inp.table("rule_terms"))
    rules = sentiment.RuleVocabulary.from_table(inp.table("rule_terms").unionByName(added))
    pages = clean_lyrics(spark, root)
    return sentiment.score_texts(pages, inp.lexicon, rules).join(tokens.count_terms(pages, added), "lyric_id", "left").select(
        "lyric_id", F.coalesce("places", F.lit(0)).cast("long").alias("added_terms"), *sentiment.SCORE_COLUMNS)


def unify_songs(spark: SparkSession, root: str) -> DataFrame:
    """One row per song with its number of listings in every source."""
    inp = Inputs(spark, root)
    return cat.unify_songs({
        "chart_rows": accepted_rows(read_chart(inp.table("chart_entries"))),
        "lyrics_pages": inp.table("lyrics_catalog"),
        "playlist_items": playlist_tracks(distinct_snapshots(inp.table("playlist_snapshots"))),
        "corpus_listings": explode_songs(inp.table("corpus_docs")),
        "releases": inp.table("release_events").select("event_id", "title", "artist").dropDuplicates(["event_id"]),
    })
