"""Eras of steady sentiment: planted shifts are found, flat series stay whole."""

import random
from statistics import fmean

from songmood.operators.eras import sentiment_eras, split_years


def plain(songs):
    """Eras of (year, compound) pairs by trying every split on the songs themselves."""
    def distance(part):
        mean = fmean(c for _, c in part)
        return sum((c - mean) ** 2 for _, c in part)

    best = None
    for year in sorted({y for y, _ in songs}):
        sides = [[s for s in songs if (s[0] < year) == before] for before in (True, False)]
        if min(map(len, sides)) >= 5:
            total = sum(map(distance, sides))
            if best is None or total < best[0] - 1e-12:
                best = total, sides
    if best and distance(songs) - best[0] > 10 * best[0] / (len(songs) - 2) + 1e-12:
        return plain(best[1][0]) + plain(best[1][1])
    years = [y for y, _ in songs]
    return [(min(years), max(years), len(songs), round(fmean(c for _, c in songs), 9))]


def test_eras_match_a_plain_search(spark):
    rng = random.Random(12)
    rows = []
    for name, level in {"flat": lambda y: 0.25, "one": lambda y: 0.5 if y < 1980 else -0.1, "noise": lambda y: 0.1,
                        "many": lambda y: [0.6, -0.4, 0.3][(y - 1960) // 15 % 3]}.items():
        for _ in range(400):
            year = rng.randint(1960, 2000)
            compound = level(year) + (0 if name == "flat" else rng.gauss(0, 0.15))
            rows.append((name, f"{name}!", str(year), round(compound, 4)))
    odd = [("one", "one", "19x5", 0.9), ("one", "one", "1999", None), ("few", "few", "1970", 0.5)]
    songs = spark.createDataFrame(rows + odd, "region string, artist string, year string, sentiment_compound double").repartition(6)
    got = {}
    for r in sentiment_eras(songs).collect():
        got.setdefault((r.scope, r.name), []).append((r.first_year, r.last_year, r.n_songs, round(r.avg_compound, 9)))
    for name in ("flat", "one", "noise", "many"):
        want = sorted(plain([(y, c) for n, _, y, c in rows if n == name]))
        assert sorted(got["region", name]) == sorted(got["artist", name]) == want
    assert len(got["region", "flat"]) == 1 and [e[0] for e in sorted(got["region", "one"])] == ["1960", "1980"] and len(got["region", "many"]) >= 3
    assert got["region", "few"] == [("1970", "1970", 1, 0.5)]


def test_of_equal_splits_the_earliest_is_made():
    # 0 for five songs, two songs between both levels, 2 for five songs.
    assert sorted(split_years([5, 2, 5], [0, 2, 10], [0, 2, 20])) == [(0, 1), (1, 3)]
