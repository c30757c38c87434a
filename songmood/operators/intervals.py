"""How certain a year's average sentiment is, by resampling its songs.

A song that charts in several rows is one piece of evidence, so songs are
drawn with all their rows.  In each of many resamples a song counts as often as
a Poisson draw says, which its own hash decides: all resamples are added up in
one pass over the songs, as whole numbers, and neither the order nor the
partitions of the rows change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.numeric import scaled_long
from songmood.operators.catalog import KEYS, with_keys

RESAMPLES = 2000
SONGS_AT_ONCE = 512
#: The chance that a song is drawn at most 0, 1, 2, ... times.
DRAWN = np.cumsum([exp(-1) / factorial(k) for k in range(18)])


def times_drawn(songs: np.ndarray, resamples: int) -> np.ndarray:
    """How often each song, given by a 64-bit hash, is drawn in each resample."""
    x = songs.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, "right")


def resampled_sums(songs: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """(year, resample, n, s): rows and sum of each resample of ``songs`` (year, song, n, s)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            years = np.array(batch["year"].to_pylist(), object)
            song, n, s = (batch[c].to_numpy() for c in ("song", "n", "s"))
            for year in set(years):
                rows = np.flatnonzero(years == year)
                total = totals.setdefault(year, np.zeros((2, resamples), np.int64))
                for part in np.split(rows, range(SONGS_AT_ONCE, len(rows), SONGS_AT_ONCE)):
                    total += np.stack([n[part], s[part]]) @ times_drawn(song[part], resamples)
        for year, (rows, sums) in totals.items():
            yield pa.RecordBatch.from_pydict({"year": [year] * resamples, "resample": np.arange(resamples, dtype=np.int32), "n": rows, "s": sums})

    parts = songs.select("year", "song", "n", "s").mapInArrow(add_up, "year string, resample int, n long, s long")
    return parts.groupBy("year", "resample").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))


def yearly_sentiment_intervals(songs: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """(year, n_rows, n_songs, avg_compound, low, high): each year's mean compound
    and its 95 % bootstrap interval, null for a year with a single song."""
    by_song = (with_keys(songs.filter(F.col("sentiment_compound").isNotNull())).groupBy("year", *KEYS)
               .agg(F.count("*").alias("n"), F.sum(scaled_long(F.col("sentiment_compound"), 4)).alias("s"))
               .select("year", F.xxhash64("year", *KEYS).alias("song"), "n", "s")).checkpoint()
    years = by_song.groupBy("year").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_songs"),
                                        (F.sum("s") / F.sum("n") / F.lit(1e4)).alias("avg_compound"))
    mean = F.col("s") / F.col("n") / F.lit(1e4)
    bounds = (resampled_sums(by_song, resamples).filter("n > 0").groupBy("year")
              .agg(F.percentile(mean, F.array(F.lit(0.025), F.lit(0.975))).alias("p")))
    several = F.col("n_songs") > 1
    return years.join(bounds, "year", "left").select(
        "year", "n_rows", "n_songs", "avg_compound", F.when(several, F.col("p")[0]).alias("low"), F.when(several, F.col("p")[1]).alias("high"))
