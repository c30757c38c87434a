"""Groups the words of a corpus with their misspellings: words one edit apart.

Two words with one edit between them share their first letters or their last
ones, so each word goes, forward and reversed, to the group of those that
begin like it. A group's vocabulary is sorted and searched with dynamic
programming: all words of a range that share a prefix share one row of the
edit matrix, of which only the three cells around the diagonal can stay within
one edit. Adjacent words' longest common prefixes (LCPs) tell where a range
parts after the next letter, and a range whose row exceeds one edit is skipped.
The queries of a group go through this scan side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.llm.words import ranges
from songmood.operators.common import broadcast_if_small

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 6
MIN_COUNT = 5
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 5
GROUP_WORDS = 50_000
QUERIES = 20_000


def word_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word): one row per run of Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({LETTERS})"))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class SortedWords:
    """A sorted vocabulary as code points, with the LCP of each word and the one before."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lcp = np.zeros(len(words), np.int64)
        same = np.arange(1, len(words))
        while len(same):
            depth = self.lcp[same]
            same = same[(depth < self.length[same]) & (depth < self.length[same - 1])]
            same = same[self.letter(same, self.lcp[same]) == self.letter(same - 1, self.lcp[same])]
            self.lcp[same] += 1

    def letter(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The code point at a place of each word, 0 outside of it."""
        if not len(self.points):
            return np.zeros(len(word), np.uint32)
        inside = (place >= 0) & (place < self.length[word])
        return np.where(inside, self.points[np.where(inside, self.first[word] + place, 0)], np.uint32(0))


def one_edit_apart(queries: SortedWords, words: SortedWords, low: np.ndarray, high: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) numbers of all pairs with exactly one edit between them.

    Query i is compared with the words from ``low[i]`` up to ``high[i]``, with
    which it has the first ``shared`` letters in common.
    """
    query = np.flatnonzero(high > low)
    low, high = low[query], high[query]
    one = np.ones(len(query), np.int8)
    left, middle, right = one, one - 1, one
    found, depth = [(query[:0], low[:0])], shared
    while len(query):
        # A word that ends here comes first in its range.
        ends = words.length[low] == depth
        past = queries.length[query] - depth
        edits = np.select([past == -1, past == 0, past == 1], [left, middle, right], 2)
        hit = ends & (edits == 1)
        found.append((query[hit], low[hit]))
        low = low + ends
        # The range parts where the LCP with the word before ends.
        borders = np.flatnonzero(words.lcp <= depth)
        begin, stop = np.searchsorted(borders, low, "right"), np.searchsorted(borders, high, "left")
        parts = np.where(low < high, stop - begin + 1, 0)
        of = np.repeat(np.arange(len(query)), parts)
        border = ranges(begin - 1, parts)
        start = np.maximum(borders[border], low[of])
        end = np.minimum(np.append(borders, len(words.lcp))[border + 1], high[of])
        letter = words.letter(start, depth)
        query, left, middle, right = query[of], left[of], middle[of], right[of]
        changed = [(queries.letter(query, depth + k) != letter).astype(np.int8) for k in (-1, 0, 1)]
        left = np.minimum(left + changed[0], middle + 1)
        middle = np.minimum(np.minimum(middle + changed[1], right + 1), left + 1)
        right = np.minimum(right + changed[2], middle + 1)
        depth += 1
        alive = (np.minimum(np.minimum(left, middle), right) <= 1) & (queries.length[query] >= depth - 1)
        query, low, high, left, middle, right = (x[alive] for x in (query, start, end, left, middle, right))
    return tuple(map(np.concatenate, zip(*found)))


def _search(shared: int):
    """The near pairs between two blocks of a group (or within one), both ways."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("turned")
        blocks, low, high = table["block"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        asked, listed = (table.filter(pa.array(blocks == b)) for b in (low, high))
        texts = listed["turned"].to_pylist()
        words, heads = SortedWords(texts), np.array([t[:shared] for t in texts], f"U{shared}")
        query, word = [], []
        for at in range(0, len(asked), QUERIES):
            part = asked["turned"][at:at + QUERIES].to_pylist()
            begin = np.array([t[:shared] for t in part], f"U{shared}")
            q, w = one_edit_apart(SortedWords(part), words, np.searchsorted(heads, begin, "left"),
                                  np.searchsorted(heads, begin, "right"), shared)
            query.append(q + at)
            word.append(w)
        a, b = (side.select(["word", "n"]).take(np.concatenate([np.zeros(0, np.int64), *rows])) for side, rows in ((asked, query), (listed, word)))
        if table["backward"][0].as_py():
            # Words that begin alike, too, have met on the forward side.
            new = pc.not_equal(*(pc.utf8_slice_codeunits(x["word"], 0, shared) for x in (a, b)))
            a, b = a.filter(new), b.filter(new)
        ways = [(a, b)] if low == high else [(a, b), (b, a)]
        return pa.concat_tables([pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}) for x, y in ways])

    return search


def near_words(vocabulary: DataFrame, min_chars: int = MIN_CHARS, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, near, near_n): all pairs of ``vocabulary`` (word, n) with exactly
    one letter inserted, deleted or replaced between them, both ways.

    Words must be distinct and have at least ``min_chars`` letters, 2 or more.
    """
    shared = min_chars // 2
    sides = F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.col("word").alias("turned")),
                              F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("turned"))))
    turned = (vocabulary.select("word", "n", sides.alias("side")).select("word", "n", "side.*")
              .withColumn("head", F.substring("turned", 1, shared)))
    # Beginnings with more words than a group should hold are compared block by block.
    large = (turned.groupBy("backward", "head").agg(F.ceil(F.count("*") / group_words).cast("int").alias("blocks"))
             .filter(F.col("blocks") > 1))
    groups = -(-2 * vocabulary.count() // group_words) or 1
    blocks, head = F.coalesce("blocks", F.lit(1)), F.xxhash64("head")
    dealt = turned.join(broadcast_if_small(large), ["backward", "head"], "left").select(
        "word", "n", "backward", "turned", F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"),
        F.when(blocks > 1, head).otherwise(F.pmod(head, F.lit(groups))).alias("group"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return (dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
            .groupBy("backward", "group", "low", "high").applyInArrow(_search(shared), "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that begins with each row of
    ``forms`` (word, form) ends. Each pass doubles the length that is followed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """One row per word of ``occurrences`` (word) with at least ``min_chars``
    letters that occurs ``min_count`` times or more: word, form, root, n,
    n_near, form_n.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ``times`` as frequent as the word, else
    null; ``root`` is where following the forms ends, the word itself without
    one. Null words are left out; no rows give no rows.
    """
    long_enough = occurrences.filter(F.length("word") >= min_chars)
    vocabulary = long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count).checkpoint()
    best = near_words(vocabulary, min_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = last_forms(words.filter(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
