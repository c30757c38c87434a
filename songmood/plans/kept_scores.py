"""Scores of lyrics pages that follow the lexicon.

The scores lie in a table together with the lexicon that they were made with.
When the lexicon changes, only pages with a word that is new, gone or valued
otherwise are scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.operators.common import broadcast_if_small
from songmood.operators.sentiment import SCORE_COLUMNS, RuleVocabulary, score_texts
from songmood.operators.tokens import lower_token_array
from songmood.sources.merged_table import MergedTable


class KeptScores:
    """The two tables below ``out``, where the next session finds them. Keep one
    ``out`` for each set of pages and rules."""

    def __init__(self, spark: SparkSession, out: str):
        self.scores = MergedTable(spark, f"{out}/scores", "lyric_id long, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS), "lyric_id")
        # A word that left the lexicon stays with a null valence.
        self.words = MergedTable(spark, f"{out}/lexicon", "token string, valence double", "token")

    def update(self, pages: DataFrame, lexicon: DataFrame, rules: RuleVocabulary) -> DataFrame:
        """Bring the scores of ``pages`` (lyric_id, lyrics) to ``lexicon``.

        Returns (lyric_id, changed_words, old_compound, new_compound) of the pages
        that were scored before and have a changed word. A second call with the
        same lexicon changes nothing and returns no rows. The lexicon is
        kept last, so an update that broke off is done again from the start.
        """
        before = self.words.read().select("token", F.col("valence").alias("old"))
        changed = lexicon.select("token", "valence").join(before, "token", "full").filter(
            ~F.col("valence").eqNullSafe(F.col("old"))).select("token", "valence").checkpoint()
        held = self.scores.read().select("lyric_id", F.col("sentiment_compound").alias("old_compound"), F.lit(True).alias("held"))
        if held.isEmpty():
            # All pages are due, whatever their words.
            due = pages.select("lyric_id", "lyrics", F.lit(None).cast("long").alias("changed_words"),
                               F.lit(None).cast("double").alias("old_compound"), F.lit(False).alias("held"))
        else:
            affected = (pages.select("lyric_id", F.explode(F.array_distinct(lower_token_array(F.col("lyrics")))).alias("token"))
                        .join(broadcast_if_small(changed.select("token")), "token").groupBy("lyric_id").agg(F.count("*").alias("changed_words")))
            due = (pages.select("lyric_id", "lyrics").join(affected, "lyric_id", "left").join(held, "lyric_id", "left")
                   .filter("changed_words is not null or held is null").checkpoint())
        scored = score_texts(due, lexicon, rules).checkpoint()
        self.scores.merge(scored)
        self.words.merge(changed)
        return due.filter("held and changed_words is not null").join(scored, "lyric_id").select(
            "lyric_id", "changed_words", "old_compound", F.col("sentiment_compound").alias("new_compound"))
