"""Removes lines that many documents share: menus, notices, boilerplate.

Lines are exploded with their place and hashed without outer white space and
case. Spark counts the distinct documents of each hash; those over the
threshold are dropped everywhere but in the document with the largest id, and
each text is put together again from the places that are left. Only hashes,
ids and places are shuffled for the counts, and a line that stands in most
documents is counted within each partition first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 20
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIRST_ID = -2**63


def _keys() -> list[Column]:
    """A null id counts as smaller than any other. The hash of the text tells
    apart rows that share an id."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("doc"), F.xxhash64("text").alias("text_key")]


def hashed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, text_key, place, line): the lines with at least ``min_chars``
    characters as 64-bit hashes, with their place in the text from 0."""
    lines = F.split(F.translate("text", UPPER, LOWER), "\n")
    exploded = docs.select(*_keys(), F.posexplode(lines).alias("place", "line"))
    stripped = exploded.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    return stripped.filter(F.length("line") >= min_chars).withColumn("line", F.xxhash64("line"))


def common_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(line, keeper): hashes found in at least ``min_documents`` documents, and
    the largest id among these."""
    once = lines.groupBy("line", "doc").agg(F.lit(1).alias("n"))
    return (once.groupBy("line").agg(F.sum("n").alias("n"), F.max("doc").alias("keeper"))
            .filter(F.col("n") >= min_documents).select("line", "keeper"))


def without_places(text: Column, places: Column) -> Column:
    """A struct of each text without the lines at ``places`` (null: all stay),
    ``n_lines`` before and ``n_dropped``."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out, n_lines, n_dropped = [], [], []
        for text, gone in zip(texts, places):
            text = text.as_py()
            lines = (text or "").split("\n")
            n_lines.append(len(lines))
            n_dropped.append(len(gone) if gone.is_valid else 0)
            if gone.is_valid:
                stays = np.ones(len(lines), bool)
                stays[gone.values.to_numpy()] = False
                text = "\n".join([lines[i] for i in np.flatnonzero(stays)])
            out.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return cut(text, places)


def without_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with common lines dropped from ``text``, and the columns
    ``n_lines`` and ``n_dropped`` (replaced if there already).

    A null text stays null; like an empty one it has one empty line. A text
    that loses all its lines becomes empty. Rows that share an id count as one
    document, and each keeps or loses a line as that document does.
    """
    lines = hashed_lines(docs, min_chars)
    dropped = lines.join(common_lines(lines, min_documents), "line").filter(F.col("doc") != F.col("keeper"))
    # Rows with equal id and text have the same places, listed once.
    places = dropped.groupBy("doc", "text_key").agg(F.collect_set("place").alias("places"))
    rows = docs.select(F.struct("*").alias("row"), *_keys())
    cut = rows.join(places, ["doc", "text_key"], "left").select("row", without_places(F.col("row.text"), F.col("places")).alias("cut"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cut.select(*(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in others),
                      "cut.n_lines", "cut.n_dropped")
