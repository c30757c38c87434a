"""Bootstrap intervals and vocabulary sketches against plain computations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from songmood.operators.intervals import yearly_sentiment_intervals
from songmood.operators.vocabulary import shared_decade_vocabulary, vocabulary_sketches


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(5)
    songs = {"1990": [(k, rng.integers(1, 6), round(float(rng.normal(0.1, 0.4)), 4)) for k in range(80)], "1991": [(0, 3, 0.5)], "1992": []}
    rows = [(year, f"Song {k}", "Ann", c) for year, found in songs.items() for k, n, c in found for _ in range(n)] + [("1992", "x", "y", None)]
    table = spark.createDataFrame(rows, "year string, title string, artist string, sentiment_compound double")
    got = {r.year: r for r in yearly_sentiment_intervals(table.repartition(5)).collect()}
    assert got.keys() == {"1990", "1991"} and (got["1991"].n_rows, got["1991"].low, got["1991"].high) == (3, None, None)
    _, n, c = (np.array(x) for x in zip(*songs["1990"]))
    drawn = rng.integers(0, 80, (20_000, 80))
    low, high = np.quantile((n * c)[drawn].sum(1) / n[drawn].sum(1), [0.025, 0.975])
    r = got["1990"]
    assert (r.n_rows, r.n_songs) == (n.sum(), 80) and r.avg_compound == pytest.approx((n * c).sum() / n.sum())
    assert max(abs(r.low - low), abs(r.high - high)) < 0.1 * (high - low)
    again = {r.year: r for r in yearly_sentiment_intervals(table.orderBy(F.rand(3)).coalesce(2)).collect()}
    assert again == got


def test_shared_words_match_exact_counts(spark):
    rng = random.Random(2)
    pages = [(k, " ".join(f"Word{rng.randint(k % 5 * 4000, k % 5 * 4000 + 12000)}" for _ in range(400))) for k in range(150)]
    songs = [(str(1960 + k % 5 * 10 + k % 7), k) for k, _ in pages] + [("196", 1), ("1960", 0), ("1960", 0)]
    sketches = vocabulary_sketches(spark.createDataFrame(songs, "year string, page long"), spark.createDataFrame(pages, "page long, lyrics string"), ["page"])
    got = {(r.decade, r.other_decade): (r.words, r.other_words, r.shared) for r in shared_decade_vocabulary(sketches).collect()}
    text, words = dict(pages), {}
    for year, k in songs:
        if len(year) == 4:
            words.setdefault(f"{year[:3]}0s", set()).update(text[k].lower().split())
    assert got.keys() == set(combinations(sorted(words), 2))
    for (a, b), found in got.items():
        exact = len(words[a]), len(words[b]), len(words[a] & words[b])
        assert max(abs(x - y) for x, y in zip(found, exact)) < 0.05 * len(words[a] | words[b])
