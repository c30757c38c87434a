"""Removes passages that an earlier document already has, down to the word.

Every window of consecutive words gets a Rabin-Karp hash, and Spark finds for
each the smallest document id that has it. To keep the shuffle small, windows
travel in runs: equal windows contain the same smallest 8-word hash, so that
hash (the anchor) picks the shard, and the run's windows follow as 64-bit
hashes. Anchors with very many windows, such as a line that many documents
have, are found first; their windows are dealt out one by one, by their own
hashes, so that no task gets them all. Within a task only the
smallest document that has a window sends it, from every place where it stands;
the others lose to that id already there. Repeated windows merge into intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.llm.words import SLICE_BYTES, Words, arrow_rows, mix, release_memory, shard_of, sharded, unpacked, window_hashes, word_hashes, words_of

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
LAST_ID = 2**63 - 1
#: Text whose windows are hashed at once; each takes many times its size.
SEND_BYTES = SLICE_BYTES // 2
#: Text whose windows are compared together: about 2 million, or 16 MB of hashes.
GROUP_BYTES = 12 << 20
GROUP_WINDOWS = 2_000_000
#: One document of so many shows which anchors are common.
SAMPLED = 32
SPANS = "doc long, text_key long, start int, stop int"


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` consecutive values."""
    size = 1
    while size * 2 <= length:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (length - size)], values[length - size:])


def _spans(doc, text_key, start, window: int) -> dict[str, np.ndarray]:
    """Windows that follow each other in one text merge into an interval of words."""
    order = np.lexsort((start, text_key, doc))
    doc, text_key, start = doc[order], text_key[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]) | (start[1:] > start[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return {"doc": doc[first], "text_key": text_key[first], "start": start[first].astype(np.int32),
            "stop": (start[last] + window).astype(np.int32)}


def _beaten(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entries whose key also stands under a smaller doc, all others)."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    least = doc[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    return order[doc > least], order[doc == least]


def _anchored(w: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, anchor, hash) of every window that lies within one text."""
    if len(w.start) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    text_of, hashes = w.text_of, word_hashes(w)
    at = np.flatnonzero(text_of[:len(text_of) - window + 1] == text_of[window - 1:])
    return at, _sliding_min(mix(window_hashes(hashes, anchor)), window - anchor + 1)[at], mix(window_hashes(hashes, window)[at])


def _common_anchors(docs: DataFrame, window: int, anchor: int, most: int) -> np.ndarray:
    """The anchors with about ``most`` windows or more, judged by a sample of one
    document in ``SAMPLED``. They only set how the work is dealt out; a corpus
    of n windows has at most about n / ``most`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch["text"], limit=SEND_BYTES):
                anchors, n = np.unique(_anchored(w, window, anchor)[1], return_counts=True)
                yield arrow_rows(anchor=anchors.view(np.int64), n=n)

    sample = docs.filter(F.pmod(F.xxhash64("doc", "text_key"), F.lit(SAMPLED)) == 0)
    counted = sample.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array([r.anchor for r in counted.filter(F.col("n") * SAMPLED >= most).collect()], np.int64).view(np.uint64)


def _send_windows(window: int, anchor: int, shards: int, common: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, text_keys = batch["doc"].to_numpy(), batch["text_key"].to_numpy()
            for w in words_of(batch["text"], limit=SEND_BYTES):
                at, anchors, whole = _anchored(w, window, anchor)
                if not len(at):
                    continue
                row = w.first_row + w.text_of[at]
                start = at - w.bounds[w.text_of[at]]
                beaten, least = _beaten(whole, docs[row])
                least.sort()
                spans = _spans(docs[row[beaten]], text_keys[row[beaten]], start[beaten], window)
                anchors, row, start, whole = anchors[least], row[least], start[least], whole[least]
                shard = shard_of(mix(np.where(np.isin(anchors, common), whole, anchors)), shards)
                new = np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1) | (shard[1:] != shard[:-1]))
                first = np.flatnonzero(new)
                runs = sharded(shard[first], {
                    "anchor": anchors[first], "doc": docs[row[first]], "text_key": text_keys[row[first]],
                    "start": start[first].astype(np.int32), "length": np.diff(np.append(first, len(new))).astype(np.int32)})
                hashed = sharded(shard, {"windows": whole})
                beaten = sharded(shard_of(mix(spans["doc"].view(np.uint64)), shards), {f"beaten_{k}": v for k, v in spans.items()})
                yield from _as_rows(runs, hashed, beaten)

    return send


COLUMNS = ("anchor", "doc", "text_key", "start", "length", "windows", "beaten_doc", "beaten_text_key", "beaten_start", "beaten_stop")


def _as_rows(runs: pa.RecordBatch, hashed: pa.RecordBatch, beaten: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
    """Runs and their windows side by side; spans that are settled go in rows of their own."""
    for part in ({**dict(zip(runs.schema.names, runs.columns)), "windows": hashed["windows"]},
                 dict(zip(beaten.schema.names, beaten.columns)) if beaten else None):
        if part:
            n = len(part["shard"])
            yield pa.RecordBatch.from_arrays([part["shard"], *(part.get(c, pa.nulls(n, pa.binary())) for c in COLUMNS)], names=["shard", *COLUMNS])


def _compare_windows(window: int):
    def compare(table: pa.Table) -> pa.Table:
        found = beaten_spans(table)
        release_memory()
        return found

    def beaten_spans(table: pa.Table) -> pa.Table:
        settled = {k: unpacked(table, f"beaten_{k}", t) for k, t in (("doc", np.int64), ("text_key", np.int64), ("start", np.int32), ("stop", np.int32))}
        anchor = unpacked(table, "anchor", np.uint64)
        length = unpacked(table, "length", np.int32).astype(np.int64)
        windows = unpacked(table, "windows", np.uint64)
        # Most anchors stand in a single run and need no comparison.
        order = np.argsort(anchor)
        same = np.diff(anchor[order], prepend=~anchor[order[:1]], append=~anchor[order[-1:]]) == 0
        run = np.sort(order[(same[:-1] | same[1:])[:len(order)]])
        count = length[run]
        inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        of_run = np.repeat(run, count)
        windows = windows[np.repeat((np.cumsum(length) - length)[run], count) + inside]
        doc = unpacked(table, "doc", np.int64)[of_run]
        beaten, _ = _beaten(windows, doc)
        spans = _spans(doc[beaten], unpacked(table, "text_key", np.int64)[of_run][beaten],
                       (unpacked(table, "start", np.int32)[of_run] + inside)[beaten], window)
        return pa.table({k: np.concatenate([settled[k], spans[k]]) for k in settled})

    return compare


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc, text_key, start, stop): word intervals of ``docs`` whose every window
    of ``window`` words also starts in a document with a smaller id. Intervals
    of a document may overlap. ``text_key`` tells apart rows that share an id.
    The groups that are compared keep their size as the corpus grows."""
    keyed = docs.select(*_keys(), "text")
    total = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-total // group_bytes) or 1
    anchor = min(ANCHOR_WORDS, window)
    common = _common_anchors(keyed, window, anchor, GROUP_WINDOWS)
    sent = keyed.mapInArrow(_send_windows(window, anchor, shards, common), "shard int, " + ", ".join(f"{c} binary" for c in COLUMNS))
    return sent.repartition(shards, "shard").groupBy("shard").applyInArrow(_compare_windows(window), SPANS)


def _keys() -> list[Column]:
    """A null id counts as larger than any other."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_key")]


def without_spans(text: Column, spans: Column) -> Column:
    """A struct of each text without the words in its intervals (single spaces
    between the kept words), ``n_words`` and ``n_removed``. A text that loses
    nothing stays as it is, nulls included."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, n_words, n_removed = [], [], []
        for text, gone in zip(texts, spans):
            text = text.as_py()
            words = (text or "").encode().split()
            n_words.append(len(words))
            n_removed.append(0)
            if gone.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                for x in gone.as_py():
                    edge[x["start"]] += 1
                    edge[x["stop"]] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                n_removed[-1] = len(words) - len(kept)
                text = b" ".join(kept).decode()
            out.append(text)
        release_memory()
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["text", "n_words", "n_removed"])

    return cut(text, spans)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns
    ``n_words`` and ``n_removed`` (replaced if there already).

    Null texts stay null and count no words; texts under ``window`` words stay whole.
    """
    spans = (repeated_spans(docs, window).groupBy("doc", "text_key")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = docs.select(F.struct("*").alias("row"), *_keys())
    cut = rows.join(spans, ["doc", "text_key"], "left").select("row", without_spans(F.col("row.text"), F.col("spans")).alias("cut"))
    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in others),
                      "cut.n_words", "cut.n_removed")
