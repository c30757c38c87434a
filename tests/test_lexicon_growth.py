"""Valences for unknown words, against a direct solution of the same equations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from songmood.operators.lexicon_growth import extend_lexicon
from songmood.operators.tokens import lower_token_array
from songmood.plans.catalog_jobs import clean_lyrics
from songmood.plans.inputs import Inputs


def extended(spark, texts, valences, terms=()):
    pages = spark.createDataFrame(list(enumerate(texts)), "lyric_id long, lyrics string")
    lexicon = spark.createDataFrame(valences, "token string, valence double")
    rules = spark.createDataFrame([(t, "booster", 0.3) for t in terms], "term string, kind string, weight double")
    return {r.token: (r.links, r.valence) for r in extend_lexicon(pages, lexicon, rules).collect()}


def test_words_take_the_mean_of_their_neighbours(spark):
    known = [("good", 2.0), ("bad", -1.0)]
    assert extended(spark, ["Good zulo BAD"], known) == {"zulo": (2, pytest.approx(0.5, abs=0.002))}
    # 'very' is left out but keeps its place; 'lone' and 'dim, far' have no way to a known word.
    got = extended(spark, ["good very aa bb cc", "lone", "dim far", None, ""], known, ["very"])
    assert got["lone"] == (0, None) and got["dim"] == got["far"] == (1, None)
    assert [got[w][0] for w in ("aa", "bb", "cc")] == [3, 3, 2] and all(got[w][1] == pytest.approx(2.0, abs=0.002) for w in ("aa", "bb", "cc"))
    assert extended(spark, ["zulo"], []) == {"zulo": (0, None)} and extended(spark, [], known) == {}


def test_equals_the_solved_equations(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    inp, pages = Inputs(spark, tables), clean_lyrics(spark, tables)
    valence = {r.token: r.valence for r in inp.lexicon.collect()}
    terms = {r.term for r in inp.table("rule_terms").collect()} - valence.keys()
    links = Counter()
    for (tokens,) in pages.select(lower_token_array(F.col("lyrics"))).collect():
        for i, a in enumerate(tokens):
            for b in tokens[i + 1:i + 4]:
                if a != b and not {a, b} & terms:
                    links[a, b] += 1
                    links[b, a] += 1
    gap = sorted({a for a, _ in links} - valence.keys())
    place = {w: k for k, w in enumerate(gap)}
    matrix, right = np.zeros((len(gap), len(gap))), np.zeros(len(gap))
    for (a, b), n in links.items():
        if a in place:
            matrix[place[a], place[a]] += n
            if b in place:
                matrix[place[a], place[b]] -= n
            else:
                right[place[a]] += n * valence[b]
    got = {r.token: r.valence for r in extend_lexicon(pages, inp.lexicon, inp.table("rule_terms")).collect() if r.links}
    assert got.keys() == place.keys()
    assert np.abs(np.linalg.solve(matrix, right) - [got[w] for w in gap]).max() <= 0.002


def test_hidden_words_get_the_right_sign(spark):
    """Made-up songs in which glad words stand among glad words."""
    glad, sad = [f"glad{k}" for k in range(20)], [f"sad{k}" for k in range(20)]
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(words + ["and", "the"], 12)) for words in (glad, sad) for _ in range(60)]
    got = extended(spark, texts, [(w, 2.0) for w in glad[:10]] + [(w, -2.0) for w in sad[:10]])
    assert all(got[w][1] > 0 for w in glad[10:]) and all(got[w][1] < 0 for w in sad[10:])
