"""Inputs of the jobs: the tables of one tables folder, read with declared
schemas, and the scoring resources derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.operators.common import broadcast_if_small
from songmood.operators.sentiment import RuleVocabulary
from songmood.session import source_tag
from songmood.sources.lexicon import read_lexicon
from songmood.sources.tables import read_table


class Inputs:
    """Tables under ``root`` (``{name}.parquet``) and the lexicon and rules."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def lexicon(self) -> DataFrame:
        """(token, valence), size-checked once and hinted for broadcast."""
        return broadcast_if_small(read_lexicon(self.table("valence_lexicon")))

    def scoring_tag(self) -> str:
        """Names the lexicon and the rules, so that scores kept under others stay apart."""
        terms = self.table("rule_terms").select(F.xxhash64("term", "kind", "weight").alias("h"))
        known = self.lexicon.select(F.xxhash64("token", "valence").alias("h")).union(terms)
        version = known.agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).first()
        return source_tag(f"{version.n} {version.s}")

    @cached_property
    def rules(self) -> RuleVocabulary:
        return RuleVocabulary.from_table(self.table("rule_terms"))
