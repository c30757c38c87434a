"""Hand-derived scoring cases and properties of the scorer."""

import pytest
from pyspark.sql import functions as F

from songmood.operators.sentiment import RuleVocabulary, score_plain, score_texts, score_words, token_valence
from songmood.operators.tokens import split_words

# Valences invented for these tests; they are not any published lexicon's.
TEST_LEXICON = {
    "happy": 3.0, "love": 3.0, "good": 2.0, "clown": -1.0, "trash": -1.0,
    "sad": -2.0, "idiot": -2.0, "loser": -2.0, "moron": -2.0, "stupid": -2.0, "worthless": -2.0,
    "bad": -2.5, "disgusting": -2.5, "pathetic": -2.5, "scum": -2.5, "hate": -3.0,
}

# (text, neg, neu, pos, compound), derived by hand from the rules.
CASES = [
    ("", 0, 0, 0, 0),
    ("I a", 0, 0, 0, 0),
    ("paper moon", 0, 1, 0, 0),
    ("good,", 0, 0, 1, 0.4588),
    ("good)", 0, 1, 0, 0),
    ("good day", 0, 0.25, 0.75, 0.4588),
    ("bad night", 0.778, 0.222, 0, -0.5423),
    ("not good", 0.713, 0.287, 0, -0.357),
    ("very happy now", 0, 0.318, 0.682, 0.6478),
    ("really SAD today", 0.668, 0.332, 0, -0.6157),
    ("never so happy!!", 0, 0.235, 0.765, 0.8188),
    ("don't love rain??", 0.642, 0.358, 0, -0.5544),
    ("was kind of good", 0, 0.526, 0.474, 0.4033),
    ("oh yeah right good", 0.5, 0.5, 0, -0.4588),
    ("least happy", 0.763, 0.237, 0, -0.4973),
    ("at least happy", 0, 0.333, 0.667, 0.6124),
    ("not good one two three good", 0.554, 0.446, 0, -0.6072),
    ("love you but hate this", 0.5, 0.273, 0.227, -0.6124),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(sorted(TEST_LEXICON.items()), "token string, valence double")


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(w, "booster", 0.293) for w in ["absolutely", "really", "so", "very", "most"]]
    rows += [(w, "dampener", -0.293) for w in ["barely", "kinda", "kind of", "sort of"]]
    rows += [(w, "negator", -0.74) for w in ["not", "never", "nothing", "dont", "cant"]]
    rows += [("the bomb", "idiom", 3.0), ("yeah right", "idiom", -2.0), ("kiss of death", "idiom", -1.5)]
    return RuleVocabulary.from_table(spark.createDataFrame(rows, "term string, kind string, weight double"))


def _scores(spark, lexicon, rules, texts, **kw):
    df = spark.createDataFrame(list(enumerate(texts)), "lyric_id long, lyrics string")
    rows = score_texts(df, lexicon, rules, **kw).collect()
    return {r.lyric_id: r for r in rows}


def test_hand_derived_cases(spark, lexicon, rules):
    got = _scores(spark, lexicon, rules, [c[0] for c in CASES])
    for i, (text, neg, neu, pos, comp) in enumerate(CASES):
        r = got[i]
        assert (r.sentiment_neg, r.sentiment_neu, r.sentiment_pos, r.sentiment_compound) == \
            pytest.approx((neg, neu, pos, comp), abs=1e-9), text


def test_repeats_own_value(spark, lexicon, rules):
    r = _scores(spark, lexicon, rules, ["not good one two three good"], repeats="own")[0]
    assert (r.sentiment_neg, r.sentiment_neu, r.sentiment_pos, r.sentiment_compound) == (0.262, 0.422, 0.316, 0.1331)


def test_null_text_gives_null_scores(spark, lexicon, rules):
    df = spark.createDataFrame([(1, None)], "lyric_id long, lyrics string")
    r = score_texts(df, lexicon, rules).collect()[0]
    assert r.sentiment_compound is None and r.sentiment_neg is None


def test_idiom_replaces_valence(spark, lexicon, rules):
    # 'the bomb' ends at 'bomb'? bomb is not in the lexicon, so only a scored word can be replaced:
    # with 'good' right after 'yeah right' the idiom lies in the three tokens before it.
    r = _scores(spark, lexicon, rules, ["oh yeah right good"])[0]
    assert r.sentiment_compound == -0.4588


def test_scores_do_not_depend_on_partitioning(spark, lexicon, rules):
    texts = [c[0] for c in CASES] * 5
    df = spark.createDataFrame(list(enumerate(texts)), "lyric_id long, lyrics string")
    a = sorted(tuple(r) for r in score_texts(df.repartition(1), lexicon, rules).collect())
    b = sorted(tuple(r) for r in score_texts(df.repartition(7), lexicon, rules).collect())
    assert a == b


def test_shares_sum_to_one_and_compound_bounded(spark, lexicon, rules):
    texts = ["HAPPY happy love!!!! good??? not bad", "sad sad SAD hate but love", "kinda good, very bad!"]
    for r in _scores(spark, lexicon, rules, texts).values():
        assert -1 <= r.sentiment_compound <= 1
        assert abs(r.sentiment_neg + r.sentiment_neu + r.sentiment_pos - 1) <= 0.002


def test_token_valence_rows_per_token(spark, lexicon, rules):
    df = spark.createDataFrame([(1, "love you but hate this"), (2, "")], "lyric_id long, lyrics string")
    rows = sorted((r.lyric_id, r.i, r.token, r.valence) for r in token_valence(df, lexicon, rules).collect())
    assert rows == [(1, 1, "love", 1.5), (1, 2, "you", 0.0), (1, 3, "but", 0.0), (1, 4, "hate", -4.5), (1, 5, "this", 0.0)]


def test_score_words_alone(spark, lexicon, rules):
    df = spark.createDataFrame([(1, "not good, a x!!")], "lyric_id long, lyrics string")
    got = {r.word: r.compound for r in score_words(split_words(df), lexicon, rules).collect()}
    assert got == {"not": 0.0, "good,": 0.4588, "a": 0.0, "x!!": 0.0}


def test_plain_scores_ignore_context(spark, lexicon, rules):
    df = spark.createDataFrame([(1, "not good"), (2, "good day"), (3, None)], "lyric_id long, lyrics string")
    got = {r.lyric_id: r for r in score_plain(df, lexicon, rules).collect()}
    assert got[1].sentiment_compound == 0.4588 and got[2].sentiment_pos == 0.75
    assert got[3].sentiment_compound is None


def test_lexicon_is_broadcast_and_songs_shuffle_once(spark, lexicon, rules):
    df = spark.createDataFrame([(1, "good day")], "lyric_id long, lyrics string")
    plan = score_texts(df, F.broadcast(lexicon), rules)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rule_vocabulary_has_no_size_limit(spark, lexicon):
    terms = spark.range(20_000).selectExpr("concat('quite', id) term", "'booster' kind", "0.293D weight")
    got = _scores(spark, lexicon, RuleVocabulary.from_table(terms), ["quite19999 happy now"])
    assert got[0].sentiment_compound == 0.6478
