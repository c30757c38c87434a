"""Copied lyrics against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from songmood.operators.copies import copied_lyrics, similar_texts


def grams(text):
    words = text.lower().replace("!", " ").replace(",", " ").split()
    return {tuple(words[k:k + 3]) for k in range(len(words) - 2)}


@pytest.fixture(scope="module")
def pages():
    """Made-up songs in versions with more and more other words, some copied under another name."""
    rng = random.Random(9)
    words = [f"w{k}" for k in range(400)]
    rows = [(1, "A", "x", ""), (2, "A", "x", "one two"), (3, "B", "y", "Just three words"), (4, "b!", "Z", "just, three WORDS!")]
    for song in range(40):
        text = [rng.choice(words) for _ in range(rng.randint(20, 90))]
        for version in range(6):
            for _ in range(version * len(text) // 25):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) + 1, f"Song {song}", f"Artist {version % 2}", " ".join(text)))
    return rows + [(900 + k, "Copy", "", rows[10][3].upper()) for k in range(30)]


def test_copies_match_all_pairs(spark, pages):
    found = copied_lyrics(spark.createDataFrame(pages, "lyric_id long, title string, artist string, lyrics string")).collect()
    got = {(r.lyric_id, r.other_lyric_id): r for r in found}
    assert len(got) == len(found)
    sets, want = {i: grams(t) for i, _, _, t in pages}, {}
    for a, b in combinations(sorted(i for i in sets if sets[i]), 2):
        alike = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if alike >= 0.5:
            want[a, b] = alike
    assert got.keys() <= want.keys() and len(got) >= 0.95 * len(want) > 400
    assert all(pair in got for pair, alike in want.items() if alike == 1)
    assert all(r.similarity == pytest.approx(want[pair], abs=1e-12) for pair, r in got.items())
    assert (got[3, 4].same_title, got[3, 4].same_artist) == (True, False)


def test_no_pages(spark):
    assert copied_lyrics(spark.createDataFrame([], "lyric_id long, title string, artist string, lyrics string")).count() == 0


def test_texts_listed_twice_are_paired_once(spark):
    texts = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [7, 8]), (2, [1, 2, 3, 4, 5]), (1, [1, 2, 3, 4])],
                                  "text_id long, phrases array<long>")
    assert [tuple(r) for r in similar_texts(texts).collect()] == [(1, 2, 0.8)]
