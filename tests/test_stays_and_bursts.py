"""Playlist stays and release bursts against worked examples and a plain computation."""

import random
from datetime import datetime, timedelta

import pytest

from songmood.operators.bursts import release_bursts
from songmood.operators.survival import playlist_stays, survival_by_mood
from songmood.sources.playlist import RESPONSE_SCHEMA

START = datetime(2024, 1, 1)


def day(n):
    return START + timedelta(days=n)


def test_songs_still_listed_are_at_risk_but_not_gone(spark):
    """Made-up snapshots of two playlists."""
    listed = [("p", 0, "abcd"), ("p", 2.5, "abc"), ("p", 5, "bc"), ("p", 9, "c"), ("q", 0, "a"), ("q", 3, None)]
    rows = [(k, p, day(n), songs and [((s, [("X",)]),) for s in songs]) for k, (p, n, songs) in enumerate(listed)]
    stays = playlist_stays(spark.createDataFrame(rows, RESPONSE_SCHEMA))
    assert {(r.playlist, r.title_key): (r.days, r.ended) for r in stays.collect()} == {
        ("p", "a"): (2, True), ("p", "b"): (5, True), ("p", "c"): (9, False), ("p", "d"): (0, True), ("q", "a"): (0, True)}
    pages = spark.createDataFrame([(s, "x", c) for s, c in (("a", 0.3), ("b", 0.05), ("c", 0.9), ("d", -0.5))], "title_key string, artist_key string, sentiment_compound double")
    got = {(r.mood, r.days): (r.at_risk, r.ended, r.survival) for r in survival_by_mood(stays, pages).collect()}
    # Of four positive stays one ends at once, one after 2 days and one after 5; the last still runs.
    assert got == {("positive", 0): (4, 1, 0.75), ("positive", 2): (3, 1, pytest.approx(0.5)), ("positive", 5): (2, 1, pytest.approx(0.25)), ("negative", 0): (1, 1, 0.0)}


def test_bursts_match_a_plain_walk(spark):
    rng = random.Random(4)
    rows = [(f"Song {rng.randint(0, 9)}", f"Artist {rng.randint(0, 6)}", day(rng.choice([rng.uniform(0, 300), 7 * rng.randint(0, 40)]))) for _ in range(250)]
    want, artists = set(), {}
    for title, artist, at in rows:
        artists.setdefault(artist.lower(), []).append((at, title))
    for artist, found in artists.items():
        runs = []
        for at, title in sorted(found):
            if runs and at - runs[-1][-1][0] < timedelta(days=7):
                runs[-1].append((at, title))
            else:
                runs.append([(at, title)])
        want |= {(artist, r[0][0], r[-1][0], len(r), len({t for _, t in r})) for r in runs if len(r) > 1}
    got = release_bursts(spark.createDataFrame(rows, "title string, artist string, released_at timestamp").repartition(3)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 10
