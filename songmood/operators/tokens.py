"""Words and sentiment tokens of cleaned lyrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import SPACE_RUN, words
from songmood.operators.common import broadcast_if_small

# Punctuation marks that may be stripped from one edge of a word before it is
# looked up: the scorer's list of single marks and mark runs.
EDGE_MARKS = [".", "!", "?", ",", ";", ":", "-", "'", '"',
              "!!", "!!!", "??", "???", "?!?", "!?!", "?!?!", "!?!?"]


def _marks_alternation() -> str:
    ordered = sorted(EDGE_MARKS, key=len, reverse=True)
    return "|".join("".join("\\" + ch for ch in m) for m in ordered)


# White space as the word splitter defines it, as a character-class body.
_SPACE = r"\s\p{Z}\x0B\x1C-\x1F\x85"
# What remains after removing the mark: two or more characters, none of them
# ASCII punctuation (\p{Punct} is exactly the 32 ASCII marks) or white space.
# The quantifier is possessive: marks are punctuation, which the core cannot
# take, so giving characters back could never help a match.
_CORE = rf"([^\p{{Punct}}{_SPACE}]{{2,}}+)"
_MARKS = rf"(?:{_marks_alternation()})"
# A whole word (bounded by white space or the text's ends) that is a core
# followed by one mark, or else one mark followed by a core.  The two forms
# cannot both match one word, since the first starts with a non-mark.
_EDGE_MARK_WORD = rf"(?<![^{_SPACE}])(?:{_CORE}{_MARKS}|{_MARKS}{_CORE})(?![^{_SPACE}])"
# The same, plus a word of one character, which is removed.
_TOKEN_REWRITE = rf"(?<![^{_SPACE}])(?:{_CORE}{_MARKS}|{_MARKS}{_CORE}|[^{_SPACE}])(?![^{_SPACE}])"


def strip_edge_marks(text: Column) -> Column:
    """``text`` with one edge mark removed from every word that qualifies
    and every one-character word removed: one regex pass over the text."""
    return F.regexp_replace(text, _TOKEN_REWRITE, "$1$2")


def strip_edge_mark(word: Column) -> Column:
    """The token of a single word of two or more characters."""
    return F.regexp_replace(word, _EDGE_MARK_WORD, "$1$2")


def split_on_space(text: Column) -> Column:
    """Maximal runs of non-white-space characters of ``text``, in order."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def token_of_word(word: Column) -> Column:
    """Token of a single word, or null for a word of fewer than two characters."""
    return F.when(F.char_length(word) > 1, strip_edge_mark(word))


def token_array(text: Column) -> Column:
    """Array of the sentiment tokens of ``text`` in order (empty for no tokens).

    Words of one character are dropped and one edge mark is stripped from
    each remaining word; both are done by regexes over the whole text, so no
    per-element lambda runs."""
    return split_on_space(strip_edge_marks(text))


def lower_token_array(text: Column) -> Column:
    """``token_array`` of the lower-cased text: element k is token k lower-cased."""
    return split_on_space(F.lower(strip_edge_marks(text)))


def split_words(df: DataFrame, key: str = "lyric_id", text: str = "lyrics") -> DataFrame:
    """One row per word of ``text``: (key, pos, word), pos counted from 1.

    Narrow: the explode runs in the partition that holds the song.
    """
    return df.select(key, F.posexplode(words(F.col(text))).alias("pos", "word")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def sentiment_tokens(df: DataFrame, key: str = "lyric_id", text: str = "lyrics") -> DataFrame:
    """One row per sentiment token of ``text``: (key, i, token), i counted from 1."""
    return df.select(key, F.posexplode(token_array(F.col(text))).alias("i", "token")).select(
        key, (F.col("i") + 1).cast("int").alias("i"), "token"
    )


def count_terms(df: DataFrame, terms: DataFrame, key: str = "lyric_id", text: str = "lyrics") -> DataFrame:
    """(key, places): how often words and phrases of ``terms`` (column ``term``)
    stand among the lower-cased tokens of ``text``, overlapping ones included.
    Texts without any are left out."""
    terms = terms.select("term").distinct()
    longest = terms.agg(F.max(F.size(F.split("term", " ")))).first()[0] or 1
    # The outer forms keep Spark from splitting each text once more to test for tokens.
    # What starts at a token, word by word; null where the text ends before.
    words = [F.get("t", F.col("k") + n) for n in range(longest)]
    here = F.array(*(F.concat(words[0], *(part for w in words[1:n] for part in (F.lit(" "), w))) for n in range(1, longest + 1)))
    tokens = df.select(key, lower_token_array(F.col(text)).alias("t")).select(key, "t", F.posexplode_outer("t").alias("k", "token"))
    found = tokens.select(key, F.explode_outer(here).alias("term"))
    return found.join(broadcast_if_small(terms), "term").groupBy(key).agg(F.count("*").alias("places"))
