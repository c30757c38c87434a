"""An interpolated, modified Kneser-Ney bigram model over the words of a corpus.

Spark counts word pairs: tasks add up the pairs of their slices and send them
by hash range, packed in bytes, so a pair is counted where its range lives and
a frequent first word is spread over sixteen ranges. Each range writes its
pairs as a sorted hash array to the shared folder, and one more exchange does
the same for what the model knows of each word. Scoring tasks map these files
and look their words up in sorted order; nothing passes through the driver
but file names and a few totals.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.llm.shared_files import delete_folder, map_arrays, write_arrays
from songmood.llm.words import Words, mix, shard_of, sharded, unpacked, word_hashes, words_of
from songmood.session import checkpoint_dir

COUNTED_BYTES = 8 << 20
BEGIN, END = np.uint64(0x1D872B41F3C59A67), np.uint64(0x6A09E667F3BCC908)
#: Text whose pairs are counted together, whatever the size of the corpus.
GROUP_BYTES = 10 << 20
#: Of a word: times seen; distinct words before it; distinct words seen once, twice and more often after it.
STATS = 5
SCORES = "n_tokens long, n_known long, base_score double, score double"


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs with the same first word lie in sixteen places of the hash space."""
    place = mix(first + (second & np.uint64(15)))
    return (place & np.uint64(0xFFFFFF << 40)) | (mix(first ^ mix(second)) >> np.uint64(24))


def _neighbours(words: Words, hashes: np.ndarray, begin, end) -> tuple[np.ndarray, np.ndarray]:
    """(the word before, the word) for each token: all words of a text, then its end."""
    return np.insert(hashes, words.bounds[:-1], begin), np.insert(hashes, words.bounds[1:], end)


def _summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys in order, a place of each, their rows added up)."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    return keys[order[first]], order[first], np.add.reduceat(rows[order], first, axis=0) if len(first) else rows[:0]


def _count_pairs(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch["text"], lower=True, limit=COUNTED_BYTES):
                before, word = _neighbours(w, word_hashes(w), BEGIN, END)
                keys, at, n = _summed(_pair_hash(before, word), np.ones(len(word), np.uint32))
                if len(keys):
                    yield sharded(shard_of(keys, shards), {"before": before[at], "word": word[at], "n": n.astype(np.uint32)})

    return count


def _times(counts: np.ndarray) -> list[int]:
    """How many entries have 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in range(1, 5)]


def _note(**totals) -> pa.Table:
    return pa.table({"shard": pa.array([-1], pa.int32()), "word": pa.nulls(1, pa.binary()), "stats": pa.nulls(1, pa.binary()), "note": [json.dumps(totals)]})


def _stored(folder: str, keys: np.ndarray, counts: list[np.ndarray]) -> list:
    """Write sorted keys and their counts, each column in 4 bytes if it fits:
    the file's name, then the kinds of its arrays."""
    arrays = [keys, *(c.astype(np.uint32 if c.max(initial=0) < 2**32 else np.int64) for c in counts)]
    return [write_arrays(folder, arrays), *(a.dtype.str for a in arrays)]


def _store_pairs(folder: str, shards: int):
    def store(table: pa.Table) -> pa.Table:
        before, word = unpacked(table, "before", np.uint64), unpacked(table, "word", np.uint64)
        keys, at, n = _summed(_pair_hash(before, word), unpacked(table, "n", np.uint32).astype(np.int64))
        before, word = before[at], word[at]
        stored = _stored(folder, keys, [n])
        stats = np.zeros((2 * len(n), STATS), np.int64)
        stats[:len(n), 0], stats[:len(n), 1] = n, 1
        stats[len(n) + np.arange(len(n)), 1 + np.minimum(n, 3)] = 1
        words, _, stats = _summed(np.concatenate([word, before]), stats)
        sent = sharded(shard_of(words, shards), {"word": words, "stats": np.ascontiguousarray(stats).view("V40")[:, 0]})
        rows = pa.table({"shard": sent["shard"], "word": sent["word"], "stats": sent["stats"], "note": pa.nulls(len(sent), pa.string())})
        return pa.concat_tables([rows, _note(pairs=stored, shard=table["shard"][0].as_py(), times=_times(n))])

    return store


def _store_words(folder: str):
    def store(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard < 0:
            return table.select(["note"])
        words, _, stats = _summed(unpacked(table, "word", np.uint64), unpacked(table, "stats", np.int64).reshape(-1, STATS))
        stored = _stored(folder, words, list(stats.T))
        seen, before = stats[:, 0], stats[:, 1]
        return _note(words=stored, shard=shard, tokens=int(seen.sum()), distinct=int((seen > 0).sum()),
                     pairs_seen=int(before.sum()), times=_times(before), wide=int((before > 2).sum())).select(["note"])

    return store


def discounts(times: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, by how many entries have 1, 2, 3 and 4."""
    if not all(times):
        return np.array([0, 0.5, 1.0, 1.5])
    one, two, three, four = times
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [0, 1, 2, 3])


@dataclass(frozen=True)
class BigramModel:
    """Where the hash arrays lie, and the totals that scoring needs."""

    folder: str
    shards: int
    pair_files: dict[int, list]
    word_files: dict[int, list]
    tokens: int
    distinct: int
    pairs_seen: int
    wide: int
    pair_times: list[int]
    word_times: list[int]

    def _find(self, files: dict[int, list], columns: int, keys: np.ndarray) -> list[np.ndarray]:
        """The stored columns for sorted keys; 0 for keys that aren't stored."""
        out = [np.zeros(len(keys), np.int64) for _ in range(columns)]
        shard = shard_of(keys, self.shards)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=self.shards))
        for a, b in zip(cuts, cuts[1:]):
            if file := files.get(int(shard[a])):
                stored, *found = map_arrays(self.folder, file[0], file[1:])
                if len(stored):
                    at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                    hit = np.flatnonzero(stored[at] == keys[a:b])
                    for column, values in zip(out, found):
                        column[a + hit] = values[at[hit]]
        return out

    def score(self, w: Words) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by word counts alone, and by the model."""
        all_words, of = np.unique(np.append(word_hashes(w), [BEGIN, END]), return_inverse=True)
        seen, before, once, twice, often = self._find(self.word_files, STATS, all_words)
        context, word = _neighbours(w, of[:-2], of[-2], of[-1])
        keys, pair_of = np.unique(_pair_hash(all_words[context], all_words[word]), return_inverse=True)
        (n,) = self._find(self.pair_files, 1, keys)

        lose = discounts(self.word_times)
        new = lose[1:] @ [self.word_times[0], self.word_times[1], self.wide] / self.pairs_seen if self.pairs_seen else 1.0
        lower = (before - lose[np.minimum(before, 3)]) / max(self.pairs_seen, 1) + new / (self.distinct + 1)

        lose = discounts(self.pair_times)
        total = seen.copy()
        total[of[-2]] = seen[of[-1]]  # texts begin as often as they end
        rest = np.where(total > 0, (lose[1] * once + lose[2] * twice + lose[3] * often) / np.maximum(total, 1), 1.0)
        higher = (n - lose[np.minimum(n, 3)])[pair_of] / np.maximum(total, 1)[context]
        score = np.log10(higher + rest[context] * lower[word])
        base = np.log10((seen + 1) / (self.tokens + self.distinct + 1))[word]
        starts = w.bounds[:-1] + np.arange(len(w.bounds) - 1)
        return (w.per_text + 1, *(np.add.reduceat(x, starts) for x in ((seen > 0)[word].astype(np.int64), base, score)))

    def scores(self, text: Column) -> Column:
        """A struct of ``SCORES`` for each text; a null text is empty and has its end alone."""

        @F.arrow_udf(SCORES)
        def scored(texts: pa.Array) -> pa.Array:
            parts = [self.score(w) for w in words_of(texts, lower=True)]
            columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0, t) for t in (int, int, float, float)]
            return pa.StructArray.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in SCORES.split(", ")])

        return scored(text)

    def delete(self) -> None:
        delete_folder(self.folder)


def train(docs: DataFrame) -> BigramModel:
    """Count the pairs of all texts of ``docs`` and store the model in the shared folder."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-total_bytes // GROUP_BYTES) or 1
    folder = f"{checkpoint_dir(docs.sparkSession)}/bigrams-{uuid.uuid4().hex}"
    pairs = docs.select("text").mapInArrow(_count_pairs(shards), "shard int, before binary, word binary, n binary")
    words = pairs.repartition(shards, "shard").groupBy("shard").applyInArrow(_store_pairs(folder, shards), "shard int, word binary, stats binary, note string")
    notes = [json.loads(r.note) for r in words.repartition(shards, "shard").groupBy("shard").applyInArrow(_store_words(folder), "note string").collect()]
    of_pairs, of_words = [x for x in notes if "pairs" in x], [x for x in notes if "words" in x]
    total: Callable[[str], int] = lambda name: sum(x[name] for x in of_words)
    times = lambda rows: [sum(x["times"][k] for x in rows) for k in range(4)]
    return BigramModel(folder, shards, {x["shard"]: x["pairs"] for x in of_pairs}, {x["shard"]: x["words"] for x in of_words},
                       total("tokens"), total("distinct"), total("pairs_seen"), total("wide"), times(of_pairs), times(of_words))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows where ``held_out`` is not true and score every row:
    doc_id, held_out, the ``SCORES`` and train_tokens, the number of tokens learnt from."""
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = train(rows.filter(~F.col("held_out")))
    scored = (rows.select("doc_id", "held_out", model.scores(F.col("text")).alias("s"))
              .select("doc_id", "held_out", "s.*", F.lit(model.tokens).cast("long").alias("train_tokens"))).checkpoint()
    if model.tokens:
        model.delete()
    return scored
