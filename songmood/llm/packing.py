"""Packs tokenized documents into training sequences of a fixed length.

Each document becomes one piece, or full-length pieces with a shorter first
one if it is longer than a sequence. Pieces are dealt evenly into groups of
bounded size that are packed on their own, which costs at most a fraction of
a sequence per group. Within a group, best fit gives a first packing, and a
local search then works on the bins that it left underfull: a bin moves a
piece to a fuller one, or exchanges one for one or two for one with it, each
time raising the sum of squared fills, until bins are empty and go.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.llm.words import ranges, span_hashes, text_slices

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
GROUP_PIECES = 50_000
#: Underfull bins that exchange pieces with each other.
NEIGHBOURS = 100
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Cuts a text into the units that are merged on their own, as published with the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ENCODED_BYTES = 8 << 20
#: First bytes of characters that are surely no white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = False
PIECES = "array<struct<start:long,length:long,ids_crc32:long>>"


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters for themselves, those from 256 on for the others in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary read from its JSON file. Its added tokens are
    single ids wherever they stand in a text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            found = json.load(f)
        added = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in added) or b"(?!)")
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in found["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.n_bytes = np.zeros(max(*ranks.values(), *added.values()) + 1, np.int64)
        for token, rank in [*ranks.items(), *((t.encode(), rank) for t, rank in added.items())]:
            self.n_bytes[rank] = len(token)

    def ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(text.decode(), allowed_special="all"), np.uint32)


@lru_cache
def vocabulary_of(path: str) -> Vocabulary:
    """Read once in each worker."""
    return Vocabulary(path)


def token_ids(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, bounds) by slice of texts. A space before a visible character always
    begins a new unit, so each distinct word of a slice is encoded only once."""
    for _, data, offsets in text_slices(texts, ENCODED_BYTES):
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 32) & VISIBLE[data[1:]]
        text = data.tobytes()
        for match in vocabulary.added.finditer(text):  # white space before an added token stays in one piece
            begins[max(match.start() - 1, 0)] = False
        head = np.zeros(len(data), bool)
        head[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins | head)
        end = np.append(start[1:], len(data))[:len(start)]
        heads = head[start]
        # Words after a space can be encoded in one string; the first of a text has no space and stands alone.
        keys = span_hashes(data, start, end) ^ heads.astype(np.uint64)
        _, sample, of = np.unique(keys, return_index=True, return_inverse=True)
        sample_head = heads[sample]
        ids, sizes = [], np.zeros(len(sample), np.int64)
        first, later = np.flatnonzero(sample_head), np.flatnonzero(~sample_head)
        for i in first:
            ids.append(vocabulary.ids(text[start[sample[i]]:end[sample[i]]]))
            sizes[i] = len(ids[-1])
        joined = vocabulary.ids(b"".join([text[a:b] for a, b in zip(start[sample[later]].tolist(), end[sample[later]].tolist())]))
        reached = np.cumsum(vocabulary.n_bytes[joined])
        stops = np.searchsorted(reached, np.cumsum(end[sample[later]] - start[sample[later]]), "left") + 1
        sizes[later] = np.diff(stops, prepend=0)
        ids = np.concatenate([*ids, joined])
        begin = np.zeros(len(sample), np.int64)
        in_order = np.concatenate([first, later])
        begin[in_order] = np.cumsum(sizes[in_order]) - sizes[in_order]
        count = sizes[of]
        yield ids[ranges(begin[of], count)], np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, offsets)]


def token_pieces(text: Column, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN, vocabulary_path: str | None = None) -> Column:
    """The pieces of each tokenized text with its end token: start, length and
    checksum of the ids. A null text is empty and so has the end token alone.

    ``vocabulary_path`` defaults to the vocabulary file in the folder that
    TOKENIZER_DIR names on each worker.
    """

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        vocabulary = vocabulary_of(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        stop, offsets, rows = np.array([end], "<u4").tobytes(), [0], []
        for ids, bounds in token_ids(texts, vocabulary):
            for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                text = ids[first:last].astype("<u4").tobytes() + stop
                n = last - first + 1
                starts = [0, *range((n - 1) % length + 1, n, length)]
                rows += [(a, b - a, zlib.crc32(text[4 * a:4 * b])) for a, b in zip(starts, [*starts[1:], n])]
                offsets.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c.copy()) for c in columns], ["start", "length", "ids_crc32"]))

    return pieces(text)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(room + 1)]
    open_ = 0  # bit f is set if a bin has f free places
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fits = open_ >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            b = by_free[free].pop()
            if not by_free[free]:
                open_ ^= 1 << free
            bins[b].append(item)
        else:
            free, b = room, len(bins)
            bins.append([item])
        by_free[free - size].append(b)
        open_ |= 1 << (free - size)
    return bins


def _exchange(given: list[int], taken: list[int], free: int, sizes: list[int]) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """The exchange that fills ``free`` best: (items to give, items to take back)."""
    best, found = 0, None
    back = [((), 0), *(((t,), sizes[t]) for t in taken)]
    pairs = [((a, b), sizes[a] + sizes[b]) for a, b in combinations(taken, 2)]
    for give, size, returns in (*(((g,), sizes[g], back + pairs) for g in given),
                                *(((a, b), sizes[a] + sizes[b], back[1:]) for a, b in combinations(given, 2))):
        for take, less in returns:
            if best < size - less <= free:
                best, found = size - less, (give, take)
    return found


def empty_bins(bins: list[list[int]], sizes: list[int], room: int, neighbours: int = NEIGHBOURS) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges with fuller ones.

    Underfull bins search in neighbourhoods of a fixed number, which hold bins
    of every fill, so the time follows the number of bins. A neighbourhood is
    done when it has as few bins as its pieces need or no exchange raises the
    sum of squared fills.
    """
    fill = [sum(sizes[i] for i in b) for b in bins]
    underfull = sorted((b for b in range(len(bins)) if fill[b] < room), key=fill.__getitem__)
    apart = -(-len(underfull) // neighbours)
    for first in range(apart):
        live, moved = underfull[first::apart], True
        while moved and len(live) > -(-sum(fill[b] for b in live) // room):
            moved = False
            for source in sorted(live, key=fill.__getitem__):
                for b in live:
                    if b == source or not fill[source] <= fill[b] < room or not (change := _exchange(bins[source], bins[b], room - fill[b], sizes)):
                        continue
                    give, take = change
                    bins[source] = [i for i in bins[source] if i not in give] + list(take)
                    bins[b] = [i for i in bins[b] if i not in take] + list(give)
                    gained = sum(sizes[i] for i in give) - sum(sizes[i] for i in take)
                    fill[b], fill[source], moved = fill[b] + gained, fill[source] - gained, True
                    if not bins[source]:
                        break
            live = [b for b in live if 0 < fill[b] < room]
    return [b for b in bins if b]


def pack(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item."""
    bins = empty_bins(best_fit(sizes.tolist(), room), sizes.tolist(), room)
    items = np.array([i for b in bins for i in b], np.int64)
    of = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    before = np.cumsum(sizes[items]) - sizes[items]
    number, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    number[items] = of
    offset[items] = before - before[np.searchsorted(of, of)]
    return number, offset


def pack_documents(docs: DataFrame, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN, vocabulary_path: str | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length,
    ids_crc32, and its place: sequence_id and offset. Repeated rows and rows
    with a null id are packed like any others."""
    cut = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), length, end, vocabulary_path)).alias("piece", "p"))
    # Written once: the numbers that deal the pieces into groups must not change if a task is repeated.
    pieces = cut.select("doc_id", "piece", "p.*").checkpoint()
    groups = -(-pieces.count() // group_pieces) or 1

    def pack_group(table: pa.Table) -> pa.Table:
        number, offset = pack(table["length"].to_numpy(), length)
        first = table["group"][0].as_py() << 32
        return table.drop_columns("group").append_column("sequence_id", pa.array(number + first)).append_column("offset", pa.array(offset))

    # Row numbers spread over the groups one by one.
    row = F.monotonically_increasing_id()
    dealt = pieces.withColumn("group", F.pmod(row + F.shiftright(row, 33), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(
        pack_group, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
