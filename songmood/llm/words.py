"""Words of text columns as numpy arrays, for operators that run in Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are cut into slices of a few megabytes, so a worker's memory follows
the slice size (or its one longest text), never the partition.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 3 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of consecutive texts: ``data[start[i]:end[i]]`` is word i, and
    text t holds the words ``bounds[t]`` up to ``bounds[t + 1]``."""

    first_row: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)


def release_memory() -> None:
    """Return what freed columns and arrays held to the system. Spark keeps its
    Python workers for later tasks, and each would hold on to it meanwhile."""
    pa.default_memory_pool().release_unused()
    # Arrays lie in the C library's memory, which keeps free parts until asked for them.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts with at most ``limit``
    bytes, or of one longer text. Nulls are empty texts."""
    column = texts.fill_null("").cast(pa.binary()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop
    del column, offsets, data
    release_memory()


def words_of(texts: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text, slice by slice; ``lower`` turns A-Z to a-z."""
    for row, data, offsets in text_slices(texts, limit):
        if lower:
            data = _LOWER[data]
        inside = ~_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
        start = np.flatnonzero(first)
        yield Words(row, data, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for length[0] entries, then the next range."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return span_hashes(words.data, words.start, words.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    at, left = start, end - start
    out = mix(left.astype(np.uint64) * _ODD)
    live = np.arange(len(at))
    while len(live):
        out[live] = mix(out[live] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def window_hashes(values: np.ndarray, length: int, base: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Rabin-Karp hashes of every window of ``length`` values: the polynomial
    sum of value i times base^(length-1-i), modulo 2^64, put together from the
    hashes of windows half as long. Entry i is the window that starts at i."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    power, size, half = np.uint64(base), 1, values.astype(np.uint64)
    out, have = None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                out = half if out is None else half[:len(out) - size] * tail + out[size:]
                have += size
                tail = power if have == size else tail * power
            if have == length:
                return out
            half = half[:-size] * power + half[size:]
            power, size = power * power, size * 2


def arrow_rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) if not isinstance(v, pa.Array) else v for v in columns.values()], names=list(columns))


def sharded(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch | None:
    """One row per shard with the shard's entries of each column as bytes, in
    their order: millions of entries travel through a shuffle as a few rows."""
    if not len(shard):
        return None
    order = np.argsort(shard, kind="stable")
    ids, first = np.unique(shard[order], return_index=True)
    stops = [*first[1:], len(order)]
    packed = {}
    for name, values in columns.items():
        values = values[order]
        packed[name] = pa.array([values[a:b].tobytes() for a, b in zip(first, stops)], pa.binary())
    return arrow_rows(shard=pa.array(ids.astype(np.int32)), **packed)


def unpacked(table: pa.Table, name: str, dtype) -> np.ndarray:
    """The entries of a packed column over all rows."""
    return np.frombuffer(b"".join(x.as_py() or b"" for x in table[name]), dtype)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the hash space, by the upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
