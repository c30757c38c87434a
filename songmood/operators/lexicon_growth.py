"""Gives words that the valence lexicon lacks a valence of their own.

Words that stand near each other are linked, the more often the stronger. Known
valences spread over these links until every unknown word has the mean of the
words around it, unknown ones included (label propagation with fixed labels).
The words stay distributed; a sweep moves one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.operators.common import MAX_BROADCAST_ROWS, broadcast_if_small
from songmood.operators.tokens import lower_token_array

#: Words at most so many places apart are linked.
REACH = 3
#: A valence is at most so far from the settled one.
TOLERANCE = 0.002
#: Sweeps between two looks at how far the valences have settled.
SWEEPS = 8


def word_links(pages: DataFrame, reach: int = REACH) -> DataFrame:
    """(token, near, n): how often two different tokens stand near each other; each pair both ways."""
    tokens = pages.select(lower_token_array(F.col("lyrics")).alias("t"))
    following = F.transform("t", lambda x, i: F.struct(x.alias("a"), F.array(*(F.get(F.col("t"), i + d) for d in range(1, reach + 1))).alias("b")))
    pairs = tokens.select(F.explode(following).alias("z")).select("z.a", F.explode("z.b").alias("b")).filter("a != b")
    counted = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n"))
    both = F.array(F.struct(F.col("a").alias("token"), F.col("b").alias("near")), F.struct(F.col("b").alias("token"), F.col("a").alias("near")))
    return counted.select(F.explode(both).alias("p"), "n").select("p.*", "n")


def extend_lexicon(pages: DataFrame, lexicon: DataFrame, rule_terms: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(token, links, valence) of every lower-cased token of ``pages`` that neither
    the lexicon nor the rules know; ``links`` counts the words near it.

    The valence is null for words that no chain of links joins to a known word.
    ``open`` is the share of a word's valence that hasn't arrived from known
    words yet. It bounds the error, so the sweeps end once it is small enough.
    """
    known = broadcast_if_small(lexicon.select(F.col("token").alias("near"), "valence"))
    terms = broadcast_if_small(lexicon.select("token").union(rule_terms.select("term")).filter("token is not null").distinct())
    words = pages.select(F.explode(F.array_distinct(lower_token_array(F.col("lyrics")))).alias("token")).distinct().join(terms, "token", "left_anti")
    links = (word_links(pages).join(terms, "token", "left_anti").join(known, "near", "left")
             .join(broadcast_if_small(terms.select(F.col("token").alias("near"), F.lit(True).alias("term"))), "near", "left")
             .filter("valence is not null or term is null").drop("term").checkpoint())
    of_known = F.col("valence").isNotNull()
    start = words.join(links.groupBy("token").agg(
        F.sum("n").alias("links"), (F.sum(F.col("n") * F.col("valence")) / F.sum("n")).alias("given"), F.max(of_known).alias("reached")), "token", "left")
    start = start.select("token", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("given", F.lit(0.0)).alias("given"),
                         F.coalesce("reached", F.lit(False)).alias("reached")).checkpoint()
    shares = (links.filter(~of_known).join(start.select("token", "links"), "token")
              .select("token", "near", (F.col("n") / F.col("links")).alias("share")).checkpoint())
    least, greatest = lexicon.agg(F.min("valence"), F.max("valence")).first()
    if least is None:
        return start.select("token", "links", F.lit(None).cast("double").alias("valence"))
    fixed = start.select("token", F.col("given").alias("arrived"), F.lit(0.0).alias("open"), "reached")
    state, reached = start.select("token", F.lit(0.0).alias("arrived"), F.lit(1.0).alias("open"), "reached").checkpoint(), -1
    # Every sweep has one row for each of these words: only the links are many.
    few = start.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    while True:
        for _ in range(SWEEPS):
            near = state.withColumnRenamed("token", "near")
            near = F.broadcast(near) if few else near
            moved = shares.join(near, "near").select("token", (F.col("share") * F.col("arrived")).alias("arrived"),
                                                     (F.col("share") * F.col("open")).alias("open"), "reached")
            state = fixed.unionByName(moved).groupBy("token").agg(
                F.sum("arrived").alias("arrived"), F.sum("open").alias("open"), F.max("reached").alias("reached"))
        state = state.checkpoint()
        # What is open comes from words whose own valences lie between these bounds,
        # which get closer with every look.
        settled = lambda bound: F.col("arrived") + F.col("open") * F.lit(bound)
        now = state.filter("reached").agg(F.count("*").alias("n"), F.max("open").alias("open"), F.min(settled(least)).alias("least"),
                                          F.max(settled(greatest)).alias("greatest")).first()
        if now.n == reached:
            if not now.n:
                break
            least, greatest = now.least, now.greatest
            if now.open * (greatest - least) / 2 <= tolerance:
                break
        reached = now.n
    valence = F.col("arrived") + F.col("open") * F.lit((least + greatest) / 2)
    return start.select("token", "links").join(state, "token").select("token", "links", F.when(F.col("reached"), valence).alias("valence"))
