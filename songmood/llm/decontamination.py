"""Finds benchmark passages in documents with spaced seeds, in SQL functions alone.

A mask picks some words of a short window and ignores the rest, so a window
with a changed word still hashes alike under a mask that skips it. Test
passages and documents are hashed at every word. Where hashes
meet, the passage is laid over the document at that place and compared word by
word; it counts if at least half of its words agree, or nearly all words of a
stretch. So a quote from a long passage counts whatever its share, and a copy
with words put in or left out counts by the stretches between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.operators.common import broadcast_if_small

#: 1 marks a word that is hashed. All masks have one length.
MASKS = ("11101101", "11011011", "10110111")
MIN_AGREEING = 0.5
#: So many words in a row are a quote if all but ``STRETCH_CHANGES`` agree.
STRETCH_WORDS = 13
STRETCH_CHANGES = 2


def words(text: Column) -> Column:
    """Lower-cased words; null and blank texts have one empty word."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")


def seeds(hashes: Column) -> Column:
    """(at, seed) for the windows of every mask that start at each word."""

    def under(mask: str) -> Column:
        def seed(at: Column) -> Column:
            picked = [F.get(hashes, at + i) for i, bit in enumerate(mask) if bit == "1"]
            return F.struct(at.alias("at"), F.xxhash64(F.lit(mask), *picked).alias("seed"))

        return F.transform(F.sequence(F.lit(0), F.size(hashes) - len(mask)), seed)

    return F.when(F.size(hashes) >= len(MASKS[0]), F.concat(*map(under, MASKS)))


def _seeded(texts: DataFrame, name: str) -> DataFrame:
    """(name, name_at, seed) for all windows of the texts."""
    hashed = texts.select(name, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.select(name, F.explode(seeds(F.col("hashes"))).alias("s")).select(name, F.col("s.at").alias(f"{name}_at"), "s.seed")


def has_stretch(same: Column) -> Column:
    """Whether nearly all of ``STRETCH_WORDS`` words in a row agree."""
    starts = F.sequence(F.lit(0), F.size(same) - STRETCH_WORDS)
    agreeing = lambda at: F.size(F.filter(F.slice(same, at + 1, STRETCH_WORDS), lambda x: x))
    return F.when(F.size(same) >= STRETCH_WORDS, F.exists(starts, lambda at: agreeing(at) >= STRETCH_WORDS - STRETCH_CHANGES)).otherwise(False)


def find_passages(docs: DataFrame, tests: DataFrame, min_agreeing: float = MIN_AGREEING) -> DataFrame:
    """(doc_id, item_id, start, n_words, n_agreeing): each test passage in each
    document that has it, where it agrees best; ``start`` is the word of the
    document where the passage begins, below 0 if its beginning is missing.

    Rows with a null id or text match nothing, nor do passages shorter than a
    mask. Rows that share an id count as one document.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    tests = tests.select("item_id", "text").filter("item_id is not null")
    marks = broadcast_if_small(_seeded(tests, "item_id").distinct())
    places = (_seeded(docs, "doc_id").join(marks, "seed")
              .select("doc_id", "item_id", (F.col("doc_id_at") - F.col("item_id_at")).alias("start")).distinct()).checkpoint()
    passages = broadcast_if_small(tests.select("item_id", words(F.col("text")).alias("passage")))
    # Exploded, the comparison is made once, not again in each expression that uses it.
    laid = (docs.join(broadcast_if_small(places), "doc_id").join(passages, "item_id")
            .select("doc_id", "item_id", "start", F.size("passage").alias("n_words"),
                    F.explode(F.array(F.zip_with(F.slice("passage", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("passage")),
                                                 F.slice(words(F.col("text")), F.greatest("start", F.lit(0)) + 1, F.size("passage")),
                                                 lambda a, b: a == b))).alias("same")))
    agreeing = laid.select("doc_id", "item_id", "start", "n_words", F.size(F.filter("same", lambda x: x)).alias("n_agreeing"),
                           has_stretch(F.col("same")).alias("quoted"))
    best = F.max(F.struct("n_agreeing", (-F.col("start")).alias("first"), "n_words")).alias("b")
    return (agreeing.filter((F.col("n_agreeing") >= F.col("n_words") * min_agreeing) | F.col("quoted")).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("b.first")).alias("start"), "b.n_words", "b.n_agreeing"))
