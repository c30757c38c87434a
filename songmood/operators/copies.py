"""Pairs of lyrics pages with nearly the same text, whatever their titles say.

Two pages are as alike as the share of three-word phrases they have in common.
Distinct texts get MinHash signatures, cut into bands; texts that agree in a
whole band are compared exactly.  Pages with equal phrases have one text id, a
hash of them, so a text that was copied a thousand times is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import match_key
from songmood.operators.catalog import with_keys
from songmood.operators.common import broadcast_if_small

PHRASE_WORDS = 3
MIN_SIMILARITY = 0.5
#: Texts that share half their phrases agree in one of 32 bands of 3 hashes with a chance of 98.6 %.
BANDS, ROWS = 32, 3


def phrases(words: Column, length: int = PHRASE_WORDS) -> Column:
    """The distinct runs of ``length`` words as sorted hashes; none for shorter texts.
    ``words`` should be a column of its own, as it is looked at once per run."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, length), " ")))))


def signature_bands(hashes: Column, bands: int = BANDS, rows: int = ROWS) -> Column:
    """One hash per band of the MinHash signature. Each signature entry is the
    least phrase hash after a mixing of its own."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed))))

    return F.array(*(F.xxhash64(*(least(b * rows + r) for r in range(rows))) for b in range(bands)))


def similar_texts(texts: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """(a, b, similarity) with a < b for the pairs of ``texts`` (text_id, phrases)
    that are at least ``least`` alike, but for the few that agree in no band.
    Texts may be listed more than once.

    Only ids and single hashes are shuffled to find the pairs; the phrases are
    then fetched for texts in a pair alone."""
    signed = texts.select("text_id", signature_bands(F.col("phrases")).alias("bands")).dropDuplicates(["text_id"]).checkpoint()
    banded = signed.select("text_id", F.posexplode("bands").alias("band", "value"))
    one, other = (banded.withColumnRenamed("text_id", name) for name in "ab")
    met = one.join(other, ["band", "value"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct().checkpoint()
    paired = broadcast_if_small(met.select(F.explode(F.array("a", "b")).alias("text_id")).distinct())
    needed = texts.join(paired, "text_id", "left_semi").dropDuplicates(["text_id"])
    first, second = (needed.select(F.col("text_id").alias(name), F.col("phrases").alias(f"p{name}")) for name in "ab")
    shared = F.size(F.array_intersect("pa", "pb"))
    return (met.join(first, "a").join(second, "b")
            .select("a", "b", (shared / (F.size("pa") + F.size("pb") - shared)).alias("similarity")).filter(F.col("similarity") >= least))


def copied_lyrics(pages: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """(lyric_id, other_lyric_id, similarity, same_title, same_artist) for pairs of
    ``pages`` (lyric_id, title, artist, lyrics) with nearly the same text.

    Pages under three words are left out. Pairs with equal phrases are all
    found; of those that share only half, about one in seventy is missed.
    """
    split = with_keys(pages).select("lyric_id", "title_key", "artist_key", F.split(match_key(F.col("lyrics")), " ").alias("words"))
    keyed = (split.select("lyric_id", "title_key", "artist_key", phrases(F.col("words")).alias("phrases"))
             .withColumn("text_id", F.xxhash64("phrases")).checkpoint().filter(F.size("phrases") > 0))
    members = keyed.select("text_id", "lyric_id", F.struct("title_key", "artist_key").alias("key"))
    same = members.groupBy("text_id").count().filter("count > 1").select(F.col("text_id").alias("a"), F.col("text_id").alias("b"), F.lit(1.0).alias("similarity"))
    ones, others = (members.select(F.col("text_id").alias(t), F.struct("lyric_id", "key").alias(f"page_{t}")) for t in "ab")
    pairs = (similar_texts(keyed.select("text_id", "phrases"), least).union(same).join(ones, "a").join(others, "b")
             .filter((F.col("a") != F.col("b")) | (F.col("page_a.lyric_id") < F.col("page_b.lyric_id"))))
    return pairs.select(
        F.least("page_a.lyric_id", "page_b.lyric_id").alias("lyric_id"), F.greatest("page_a.lyric_id", "page_b.lyric_id").alias("other_lyric_id"), "similarity",
        *((F.col(f"page_a.key.{k}_key").eqNullSafe(F.col(f"page_b.key.{k}_key"))).alias(f"same_{k}") for k in ("title", "artist")))
