"""Deals records into shards of nearly equal size, in the order of a key.

A bounded sample, in which a record's chance follows its size, gives quantiles
of the key as splitters; a splitter key has a range of its own. Ranges that
turn out too large are subdivided: between splitters by key, and a single hot
key by record. With exact totals of the ranges and running sums inside them,
each record knows how many bytes lie before it, which names its shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_RECORDS = 20_000
RANGES_PER_SHARD = 8
#: Records with equal keys stay together up to this share of a shard.
GROUP_SHARE = 0.05


def splitters(records: DataFrame, total: int, ranges: int, sample: int = SAMPLE_RECORDS) -> list[int]:
    """Quantiles by size of ``key`` from about ``sample`` records, picked by a
    hash of the record, so that a repeated task picks the same."""
    chance = F.pmod(F.xxhash64("key", "tie"), F.lit(1 << 30)) / float(1 << 30)
    keys = np.sort([r.key for r in records.filter(chance < F.col("size") * (sample / max(total, 1))).select("key").collect()])
    return sorted({int(keys[len(keys) * k // ranges]) for k in range(1, ranges)}) if len(keys) else []


def range_of(key: Column, cuts: list[int]) -> Column:
    """Odd numbers are splitter keys, even numbers the keys between them."""

    @F.arrow_udf("int")
    def number(keys: pa.Array) -> pa.Array:
        keys, at = keys.to_numpy(zero_copy_only=False), np.array(cuts, np.int64)
        return pa.array((np.searchsorted(at, keys, "left") + np.searchsorted(at, keys, "right")).astype(np.int32))

    return number(key)


def shard_by_size(records: DataFrame, shards: int) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard).

    Needs the columns ``key`` (long, not null), ``tie`` (orders records with
    equal keys) and ``size`` (long). Records with equal keys share a shard
    unless they take up more than ``GROUP_SHARE`` of one and are larger than the
    largest record. Shard sizes differ by about one such group.
    """
    records = records.drop("shard", "slot").checkpoint()
    total, largest = (x or 0 for x in records.agg(F.sum("size"), F.max("size")).first())
    cuts = splitters(records, total, shards * RANGES_PER_SHARD)
    ranged = records.withColumn("_range", range_of(F.col("key"), cuts))
    most = max(2 * total / (shards * RANGES_PER_SHARD), largest)
    large = {r["_range"]: int(r.n / most) + 1 for r in ranged.groupBy("_range").agg(F.sum("size").alias("n")).filter(F.col("n") > most).collect()}
    parts = F.coalesce(F.create_map(*(F.lit(x) for pair in large.items() for x in pair))[F.col("_range")], F.lit(1)) if large else F.lit(1)
    # An odd range is one key, so only its records can be told apart.
    part = F.pmod(F.when(F.col("_range") % 2 == 1, F.xxhash64("tie")).otherwise(F.xxhash64("key")), parts)
    inside, group = Window.partitionBy("_range", "_part").orderBy("key", "tie"), Window.partitionBy("_range", "_part", "key")
    running = (ranged.withColumn("_part", part)
               .withColumn("_bytes", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_row", F.row_number().over(inside))
               .withColumn("_group_bytes", F.sum("size").over(group))
               .withColumn("_group_end", F.max("_bytes").over(group))).checkpoint()
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part of a range: a few for each shard.
    starts = (running.groupBy("_range", "_part").agg(F.sum("size").alias("n"), F.count("*").alias("rows"))
              .select("_range", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before")))
    together = F.col("_group_bytes") <= max(GROUP_SHARE * total / shards, largest)
    middle = F.col("_bytes_before") + F.when(together, F.col("_group_end") - F.col("_group_bytes") / 2).otherwise(F.col("_bytes") - F.col("size") / 2)
    placed = (running.join(F.broadcast(starts), ["_range", "_part"])
              .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
              .withColumn("slot", F.col("_rows_before") + F.col("_row") - 1))
    first = placed.groupBy("shard").agg(F.min("slot").alias("_first"))
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("slot") - F.col("_first"))
            .select(*records.columns, "shard", "slot"))
