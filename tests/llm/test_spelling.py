"""Words one edit apart against a comparison of all pairs."""

import random
from collections import Counter, defaultdict

import pytest

from songmood.llm.spelling import near_words, spelling_variants, word_occurrences


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


@pytest.fixture(scope="module")
def words():
    """Made-up words over few letters, some beyond 16 bits, with many near ones, and two very long ones."""
    rng = random.Random(5)
    found = {"".join(rng.choice("abé𝄞") for _ in range(rng.randint(6, 9))) for _ in range(900)}
    return sorted(found | {"a" * 5000, "a" * 5001, "aaaaaa", "aaaaaaa"})


@pytest.mark.parametrize("group_words", [50_000, 40])
def test_near_words_match_all_pairs(spark, words, group_words):
    vocabulary = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    got = [(r.word, r.near, r.near_n) for r in near_words(vocabulary, group_words=group_words).collect()]
    want = {(a, b, k) for a in words for k, b in enumerate(words) if one_edit(a, b)}
    assert len(got) == len(set(got)) and set(got) == want


def test_forms_and_roots(spark, words):
    rng = random.Random(8)
    counts = {w: rng.choice([4, 5, 30, 160, 900]) for w in words[:300]} | {"short": 99, None: 7}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, root string")).collect()}
    kept = {w: n for w, n in counts.items() if w and len(w) >= 6 and n >= 5}
    assert got.keys() == kept.keys()
    near, forms = defaultdict(list), {}
    for a in kept:
        near[a] = sorted((b for b in kept if one_edit(a, b)), key=lambda b: (-kept[b], b))
        forms[a] = near[a][0] if near[a] and kept[near[a][0]] >= 5 * kept[a] else None
    chains = Counter()
    for a, r in got.items():
        root, steps = a, 0
        while forms[root]:
            root, steps = forms[root], steps + 1
        chains[steps] += 1
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (forms[a], root, kept[a], len(near[a]), kept.get(forms[a]))
    assert chains[2] > 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Straße, NAÏVE x2y"), (2, None), (None, ""), (4, "no—yes")], "doc_id long, text string")
    assert sorted(r.word for r in word_occurrences(docs).collect()) == sorted(["straße", "naÏve", "x", "y", "no", "yes"])
    assert spelling_variants(word_occurrences(docs.filter("false"))).count() == 0
