"""Cleaning, words and tokens on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from songmood.functions.text import clean_text, drop_header_line, flatten_lines, match_key, strip_section_tags, words
from songmood.operators.tokens import sentiment_tokens, split_words, token_of_word


def _one(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(col_fn(F.col("x"))).collect()]


def test_drop_header_line(spark):
    assert _one(spark, drop_header_line, ["H\ngood\nday", "H", None, "H\r\nx", ""]) == ["good\nday", "", None, "x", ""]


def test_flatten_keeps_words_apart(spark):
    assert _one(spark, lambda c: flatten_lines(drop_header_line(c)), ["H\ngood\nday"]) == ["good day"]


def test_strip_section_tags(spark):
    got = _one(spark, strip_section_tags, ["a [Chorus] b", "up[open down", "[a[b] c", "x (ad-lib) y]"])
    assert got == ["a  b", "up[open down", " c", "x (ad-lib) y]"]


def test_clean_text_examples(spark):
    got = _one(spark, clean_text, ["H\ngood\nday", "H\n[Intro]good", "H", "H\nup[open down", "H\n  \t "])
    assert got == ["good day", "good", "", "up[open down", "  \t "]


def test_words_split_on_unicode_space(spark):
    text = "a b c\td\re\x0bf\x1cg\x85h  i"
    assert _one(spark, words, [text]) == [list("abcdefghi")]
    assert _one(spark, words, ["", "   "]) == [[], []]


def test_every_white_space_character_parts_words(spark):
    spaces = [chr(c) for c in range(0x10000) if chr(c).isspace()]
    others = ["\x00", "\x7f", "\xad", "\u200b", "\u2060", "\ufeff", "\U0001f3b5"]
    assert _one(spark, words, [f"a{c}b" for c in spaces + others]) == [["a", "b"]] * len(spaces) + [[f"a{c}b"] for c in others]


def test_match_key(spark):
    got = _one(spark, match_key, ["Salt, Smoke ", "salt  smoke", "Béa Lune feat. Kit", None])
    assert got == ["salt smoke", "salt smoke", "béa lune feat kit", None]


def test_token_rule_examples(spark):
    words_in = ["good,", "nothin'", "'cause", "good)", "good...", ":)", "don't", "a", "!!", "yes!!!", "x!"]
    got = _one(spark, token_of_word, words_in)
    assert got == ["good", "nothin", "cause", "good)", "good...", ":)", "don't", None, "!!", "yes", "x!"]


def test_tokens_and_words_positions(spark):
    df = spark.createDataFrame([(1, "I said good, 'cause a day"), (2, "")], "lyric_id long, lyrics string")
    toks = sorted((r.lyric_id, r.i, r.token) for r in sentiment_tokens(df).collect())
    assert toks == [(1, 1, "said"), (1, 2, "good"), (1, 3, "cause"), (1, 4, "day")]
    ws = sorted((r.lyric_id, r.pos, r.word) for r in split_words(df).collect())
    assert [w for _, _, w in ws] == ["I", "said", "good,", "'cause", "a", "day"]
