"""Quality rules on repeated text, found with a suffix array over each text's words.

Suffixes are ordered by prefix doubling: after round k they are ordered by
their first 2^k words, and only suffixes that still tie go on. Neighbours in
that order share the longest common prefixes, so the longest repeat that
starts at each word is known; the union of these spans is the repeated part
of the text. All texts of a slice are ordered at once, each under its own
key, so short texts cost no call of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.llm.words import Words, mix, word_hashes, words_of

MIN_REPEAT = 8
MAX_REPEATED_SHARE = 0.30
MAX_LONGEST_SHARE = 0.20
MIN_WORDS = 20
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, longest_repeat long")


def longest_repeats(words: Words, least: int) -> np.ndarray:
    """For each word, the length of the longest word sequence that starts there
    and starts again elsewhere in the same text; 0 if shorter than ``least``."""
    n = len(words.start)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    text = words.text_of
    stop = words.bounds[1:][text]
    keys = mix(word_hashes(words) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    head = np.maximum.accumulate(np.where(np.diff(keys[order], prepend=~keys[order[0]]) != 0, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = head
    tied = order[_shared(head)]
    ranks, size = [], 1
    while len(tied):
        if size * 2 > least:
            ranks.append((size, rank.copy()))
        following = np.zeros(len(tied), np.int64)
        inside = tied + size < stop[tied]
        following[inside] = rank[tied[inside] + size] + 1
        pair = rank[tied] * (n + 1) + following
        by_pair = np.argsort(pair)
        tied, pair = tied[by_pair], pair[by_pair]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(pair // (n + 1), prepend=-1) != 0, place, 0))
        head = np.maximum.accumulate(np.where(np.diff(pair, prepend=-1) != 0, place, 0))
        rank[tied] += head - group
        size *= 2
        order[rank[tied] + place - head] = tied
        tied = tied[_shared(head)]
    same = text[order[:-1]] == text[order[1:]]
    left, right = order[:-1][same], order[1:][same]
    common = np.zeros(len(left), np.int64)
    for size, level in reversed(ranks):
        a, b = left + common, right + common
        at = np.flatnonzero((a + size <= stop[left]) & (b + size <= stop[right]))
        common[at[level[a[at]] == level[b[at]]]] += size
    # Rounds below ``least`` words are not kept, so the last few words are compared one by one.
    going = np.flatnonzero(common)
    while len(going):
        a, b = left[going] + common[going], right[going] + common[going]
        fits = (a < stop[left[going]]) & (b < stop[right[going]])
        going = going[fits][keys[a[fits]] == keys[b[fits]]]
        common[going] += 1
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    longest[longest < least] = 0
    return longest


def _shared(head: np.ndarray) -> np.ndarray:
    """Which entries of a sorted list of group heads have company."""
    alone = np.diff(head, prepend=-1, append=len(head) + 1) != 0
    return ~(alone[:-1] & alone[1:])


def covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any span."""
    edge = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.encode().split(b"\n") if x.split()]
    return len(lines) - len(set(lines))


def repetition_metrics(text: Column, min_repeat: int = MIN_REPEAT) -> Column:
    """A struct of ``METRICS`` for each text; null and empty texts count 0 throughout."""

    @F.arrow_udf(METRICS)
    def metrics(texts: pa.Array) -> pa.Array:
        columns = [[] for _ in range(6)]
        for w in words_of(texts):
            repeats = longest_repeats(w, min_repeat)
            at = np.flatnonzero(repeats)
            # Code points: all bytes but those that continue one.
            letters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(SYMBOLS[w.data])])
            longest = np.zeros(len(w.bounds) - 1, np.int64)
            np.maximum.at(longest, w.text_of[at], repeats[at])
            for column, values in zip(columns, (
                w.per_text,
                _sums(letters[w.end] - letters[w.start], w.bounds),
                _sums(symbols[w.end] - symbols[w.start], w.bounds),
                None,
                _sums(covered(at, repeats[at], len(w.start)), w.bounds),
                longest,
            )):
                if values is not None:
                    column.append(values)
        columns[3] = [np.fromiter((_repeated_lines(x.as_py() or "") for x in texts), np.int64, len(texts))]
        names = [x.split()[0] for x in METRICS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([*c, np.zeros(0, np.int64)]), pa.int64()) for c in columns], names)

    return metrics(text)


def passes(metrics: Column, min_words: int = MIN_WORDS, max_repeated_share: float = MAX_REPEATED_SHARE,
           max_longest_share: float = MAX_LONGEST_SHARE) -> Column:
    """True for a text that is long enough, is covered by repeats to at most
    ``max_repeated_share`` of its words, and whose longest repeat spans at most
    ``max_longest_share`` of them."""
    n = metrics["n_words"]
    return ((n >= min_words)
            & (metrics["n_repeat_words"] <= n * F.lit(max_repeated_share))
            & (metrics["longest_repeat"] <= n * F.lit(max_longest_share)))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its repetition metrics and whether it is kept."""
    scored = docs.select("doc_id", repetition_metrics(F.col("text")).alias("m"))
    return scored.select("doc_id", "m.*", passes(F.col("m")).alias("kept"))
