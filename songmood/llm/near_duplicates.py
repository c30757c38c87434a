"""Near duplicates by SimHash fingerprints, found exactly in cells of agreeing
segments, of which large ones are split by vantage-point trees.

Random 64-bit fingerprints lie about 32 bits from any vantage point, so a tree
over whole fingerprints prunes little at a radius of a few bits. Fingerprints
within ``radius`` bits, however, agree wholly on at least two of
``radius + 2`` segments, and so share the cell of those two. Spark deals the
distinct fingerprints into cells; a tree then splits every large cell into
balls and their outsides that overlap by the radius, which by the triangle
inequality leaves each close pair together in one shard. A cell reports only
links that join groups not joined before, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.llm.words import ranges, text_slices
from songmood.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LEAF = 4096
BLOCK = 256
#: Segments on which two close fingerprints agree for certain, and which pick their cells.
AGREEING = 2


def shingle_hashes(texts: pa.Array, shingle: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, bounds) by slice: XXH64 of each run of ``shingle`` lower-cased
    words joined by spaces; a text with fewer words has one run of them all."""
    digest = xxhash.xxh64_intdigest
    for _, data, offsets in text_slices(texts):
        data = data.tobytes().lower()
        split = [data[a:b].split() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        line = b" ".join(b" ".join(x) for x in split if x) + b" "
        end = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        start = np.concatenate([[0], end[:-1] + 1])
        words = np.array([len(x) for x in split])
        runs = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
        first = ranges(np.cumsum(words) - words, runs)
        last = np.minimum(first + shingle, np.repeat(np.cumsum(words), runs)) - 1
        yield (np.fromiter((digest(line[a:b], SEED) for a, b in zip(start[first].tolist(), end[last].tolist())), np.uint64, len(first)),
               np.concatenate([[0], np.cumsum(runs)]))


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per group, the bits that are set in more than half of its hashes; 0 for none."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    if len(filled):
        # Eight one-byte counters in a number hold for up to 255 hashes at a time.
        parts = -(-sizes[filled] // 255)
        starts = np.repeat(bounds[filled], parts) + 255 * ranges(np.zeros(len(filled), np.int64), parts)
        groups = np.cumsum(parts) - parts
        for bit in range(8):
            eight = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
            ones = np.add.reduceat(eight.view(np.uint8).reshape(-1, 8), groups, axis=0, dtype=np.int64)
            votes = (2 * ones > sizes[filled][:, None]).astype(np.uint8)
            out[filled] |= votes.view(np.uint64)[:, 0] << np.uint64(bit)
    return out


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of each text as a long; 0 for null texts and texts without words."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [majority_bits(h, b).view(np.int64) for h, b in shingle_hashes(texts, shingle)]
        return pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]))

    return simhash(text)


class Groups:
    """Groups of points that are joined step by step; keeps the joining links."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, point: int, others: np.ndarray) -> None:
        """Link ``point`` to those of ``others`` that aren't in its group yet, one per group."""
        labels, first = np.unique(self.label[others], return_index=True)
        new = labels != self.label[point]
        if new.any():
            self.links += [(point, int(others[i])) for i in first[new]]
            self.label[np.isin(self.label, labels[new])] = self.label[point]


def link_close(points: np.ndarray, radius: int, leaf: int = LEAF) -> list[tuple[int, int]]:
    """Links (i, j) between points at most ``radius`` bits apart that connect
    whatever the links between all such pairs would connect."""
    groups, todo = Groups(len(points)), [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) > leaf:
            away = np.bitwise_count(points[rows] ^ points[rows[0]])
            groups.join(int(rows[0]), rows[away <= radius])
            if away.max() <= radius:
                continue
            # Whoever is close to a point of the ball lies in the ball widened by the radius.
            counts = np.cumsum(np.bincount(away, minlength=65 + radius))
            cut = int(np.argmin(np.maximum(counts[radius:65 + radius], len(rows) - counts[:65])))
            inner, outer = rows[away <= cut + radius], rows[away > cut]
            if max(len(inner), len(outer)) < len(rows):
                todo += [inner, outer]
                continue
        for k in range(0, len(rows), BLOCK):
            block = rows[k:k + BLOCK]
            close = np.bitwise_count(points[block][:, None] ^ points[rows[k:]][None, :]) <= radius
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                groups.join(int(block[i]), rows[k:][close[i]])
    return groups.links


def _cell_links(radius: int):
    """Links within each cell; the cells come sorted, and one may go on in the next batch."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, points = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(cells, points):
            edges = [np.zeros((0, 2), np.int64)]
            same = np.diff(cells, prepend=~cells[:1], append=~cells[-1:]) == 0
            shared = same[:-1] | same[1:]
            cells, points = cells[shared], points[shared]
            for part in np.split(points, np.flatnonzero(np.diff(cells)) + 1):
                if len(part) and (pairs := link_close(part, radius)):
                    edges.append(part[np.array(pairs)].view(np.int64))
            src, dst = np.concatenate(edges).T
            return pa.RecordBatch.from_arrays([pa.array(src.copy()), pa.array(dst.copy())], names=["src", "dst"])

        for batch in batches:
            cells = np.concatenate([cells, batch["cell"].to_numpy()])
            points = np.concatenate([points, batch["fp"].to_numpy().view(np.uint64)])
            if len(cells) and cells[0] != cells[-1]:
                done = np.searchsorted(cells, cells[-1])
                yield found(cells[:done], points[:done])
                cells, points = cells[done:], points[done:]
        yield found(cells, points)

    return links


def close_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(src, dst): links between distinct fingerprints ``fp`` at most ``radius`` bits apart."""
    segments = radius + AGREEING
    cuts = [round(64 * k / segments) for k in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    cells = F.array(*(
        F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(int(np.uint64(sum(both)).view(np.int64))).cast("long")))
        for k, both in enumerate(combinations(masks, AGREEING))))
    dealt = fingerprints.select("fp", F.explode(cells).alias("cell")).repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(_cell_links(radius), "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id): the fingerprint of each row of ``docs`` and the
    smallest doc_id reachable over fingerprints at most ``radius`` bits apart.

    Texts without words share fingerprint 0. Rows with a null id belong to a
    group like any other but don't name it, unless the group has no other ids.
    """
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    # Copies meet in one row here, counted up before the shuffle, so a hot text stays one point.
    points = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = close_links(points.select("fp"), radius).checkpoint()
    both = links.union(links.select("dst", "src"))
    linked = connected_components(both.select(F.col("src").alias("node")).distinct(), both)
    named = points.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = named.select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(names, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
