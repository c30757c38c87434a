"""Eras of steady sentiment: the years in which a series of songs shifted.

A series is split where that lowers the squared distances from the mean the
most, as long as this pays, and both sides are split again.  All that a split
needs are counts, sums and sums of squares by year, which Spark adds up first,
so a series has one row per year however many songs it holds.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.numeric import scaled_long
from songmood.functions.text import match_key

LEAST_SONGS = 5
#: A split must lower the mean squared distance by so many times its own size.
GAIN = 10


def split_years(counts: list[int], sums: list[int], squares: list[int], least_songs: int = LEAST_SONGS, gain: int = GAIN) -> list[tuple[int, int]]:
    """(first, past last) places of the eras of a series with these whole numbers by year."""
    n, s, q = ([0, *accumulate(int(x) for x in column)] for column in (counts, sums, squares))

    def distance(a: int, b: int) -> Fraction:
        return q[b] - q[a] - Fraction((s[b] - s[a]) ** 2, n[b] - n[a])

    eras, open_ = [], [(0, len(counts))]
    while open_:
        a, b = open_.pop()
        places = [k for k in range(a + 1, b) if n[k] - n[a] >= least_songs and n[b] - n[k] >= least_songs]
        best = min(((distance(a, k) + distance(k, b), k) for k in places), default=None)
        if best and (distance(a, b) - best[0]) * (n[b] - n[a] - 2) > gain * best[0]:
            open_ += [(best[1], b), (a, best[1])]
        else:
            eras.append((a, b))
    return eras


def sentiment_eras(songs: DataFrame) -> DataFrame:
    """(scope, name, first_year, last_year, n_songs, avg_compound): the eras of
    each region's and each artist's charted ``songs``. Songs without a year of
    four digits or without a compound are left out."""
    usable = songs.filter(F.col("year").rlike("^[0-9]{4}$") & F.col("sentiment_compound").isNotNull())
    series = F.explode(F.array(F.struct(F.lit("region").alias("scope"), F.col("region").alias("name")),
                               F.struct(F.lit("artist").alias("scope"), match_key(F.col("artist")).alias("name")))).alias("series")
    c = scaled_long(F.col("sentiment_compound"), 4)
    years = usable.select("year", c.alias("c"), series).groupBy("series.scope", "series.name", "year").agg(
        F.count("*").alias("n"), F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("q"))

    @F.udf("array<struct<first_year string, last_year string, n_songs long, avg_compound double>>")
    def eras(rows):
        found = []
        for a, b in split_years(*([r[k] for r in rows] for k in "nsq")):
            n = sum(r["n"] for r in rows[a:b])
            found.append((rows[a]["year"], rows[b - 1]["year"], n, sum(r["s"] for r in rows[a:b]) / n / 1e4))
        return found

    # Most artists have a year or two, so series pass through Python in batches, a row each.
    series = years.groupBy("scope", "name").agg(F.sort_array(F.collect_list(F.struct("year", "n", "s", "q"))).alias("years"))
    return series.select("scope", "name", eras("years").alias("eras")).select("scope", "name", F.inline_outer("eras"))
