"""Similarity search for songs whose exact title and artist have no lyrics page.

Two texts are alike by the share of three-character substrings they have in
common.  Similar artists are found first, among their distinct names.  Titles
are compared only within them, and only those that share a rare substring, so
neither a common word nor an artist with very many songs adds many candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import has_text
from songmood.operators.catalog import KEYS
from songmood.operators.common import broadcast_if_small

MIN_SIMILARITY = 0.6


def trigrams(text: Column) -> Column:
    """The distinct three-character substrings; a shorter text is its own only one."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(3))))


def rare_grams(names: DataFrame, name: str, least: float) -> DataFrame:
    """(name, n, grams, place, gram) for each distinct text: its ``n`` substrings as
    numbers, and a row for each of the rarest ones with its ``place`` among them.

    Two texts that are at least ``least`` alike share one of their rarest
    substrings: of n, all but ``least`` x n of the most frequent, plus one."""
    single = names.select(name).distinct().withColumn("grams", trigrams(F.col(name))).select(name, F.explode("grams").alias("text"))
    uses = single.groupBy("text").agg(F.count("*").alias("uses")).withColumn("gram", F.monotonically_increasing_id()).checkpoint()
    ranked = (single.join(broadcast_if_small(uses), "text").groupBy(name)
              .agg(F.array_sort(F.collect_list(F.struct("uses", "gram")))["gram"].alias("grams")).withColumn("n", F.size("grams")))
    # The small amount keeps a product such as 0.6 x 35 from rounding up.
    needed = F.ceil(F.col("n") * F.lit(least) - F.lit(1e-6)).cast("int")
    return ranked.select(name, "n", "grams", F.posexplode(F.slice("grams", F.lit(1), F.col("n") - needed + 1)).alias("place", "gram"))


def alike(asked: DataFrame, known: DataFrame, on: list[str], least: float) -> DataFrame:
    """Rows of ``asked`` and ``known``, both with the columns of ``rare_grams``,
    that are equal in ``on`` and at least ``least`` alike, with their ``likeness``.
    A pair comes once for each rare substring that it shares.

    Comparing costs far more than the few bytes shuffled tell, so the number of
    tasks is fixed."""
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    other = known.withColumnsRenamed({"n": "m", "grams": "others", "place": "other_place"})
    pairs = asked.repartition(tasks, *on, "gram").join(other.repartition(tasks, *on, "gram"), [*on, "gram"])
    # If this is the first substring that they share, only later ones can follow.
    most = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place"))
    shared = F.size(F.array_intersect("grams", "others"))
    return (pairs.filter(most >= (F.col("n") + F.col("m")) * F.lit(least / (1 + least)) - F.lit(1e-6))
            .withColumn("likeness", shared / (F.col("n") + F.col("m") - shared)).filter(F.col("likeness") >= least)
            .drop("gram", "n", "m", "grams", "others", "place", "other_place"))


def similar_names(wanted: DataFrame, known: DataFrame, name: str, least: float = MIN_SIMILARITY) -> DataFrame:
    """(name, found, likeness) for all pairs of distinct texts that are at least
    ``least`` alike."""
    grams = rare_grams(wanted.select(name).union(known.select(name)), name, least).checkpoint()
    asked, found = (grams.join(df.select(name).distinct(), name, "left_semi") for df in (wanted, known))
    return alike(asked, found.withColumnRenamed(name, "found"), [], least).distinct()


def similar_pages(songs: DataFrame, pages: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """(title_key, artist_key, chart_rows, lyric_id, similarity) of the ``songs``
    that none of the ``pages`` has exactly: the page with text whose title and
    artist are both most alike, or nulls if none is ``least`` alike."""
    missing = songs.groupBy(*KEYS).agg(F.count("*").alias("chart_rows")).join(pages.select(*KEYS), KEYS, "left_anti").checkpoint()
    usable = pages.filter(has_text(F.col("raw_lyrics"))).select(*KEYS, "lyric_id").checkpoint()
    artists = similar_names(missing, usable, "artist_key", least).withColumnRenamed("likeness", "like_artist").checkpoint()
    asked = missing.select(*KEYS).join(artists, "artist_key")
    known = usable.withColumnRenamed("artist_key", "found").join(artists.select("found").distinct(), "found", "left_semi")
    titles = rare_grams(asked.select("title_key").union(known.select("title_key")), "title_key", least).checkpoint()
    hits = alike(asked.join(titles, "title_key"), known.join(titles, "title_key").drop("title_key"), ["found"], least)
    best = (hits.withColumn("similarity", F.least("likeness", "like_artist")).groupBy(*KEYS)
            .agg(F.max(F.struct("similarity", (-F.col("lyric_id")).alias("last"))).alias("b")))
    return missing.join(best, KEYS, "left").select(*KEYS, "chart_rows", (-F.col("b.last")).alias("lyric_id"), "b.similarity")
