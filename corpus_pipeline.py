"""From raw documents to packed training sequences, in five stages.

Each stage is written to the cluster's shared folder and read again by the
next, so a lost executor costs at most the stage at work. All but the last
return the columns of the documents they were given.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.llm.decontamination import find_passages
from songmood.llm.jobs import table
from songmood.llm.near_duplicates import near_duplicates
from songmood.llm.packing import pack_documents
from songmood.llm.passages import without_repeated_passages
from songmood.llm.repetition import passes, repetition_metrics
from songmood.operators.common import broadcast_if_small
from songmood.session import build_session, checkpoint_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the given ids; rows with a null id stay."""
    return docs.join(broadcast_if_small(ids.distinct()), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return docs.withColumn("_metrics", repetition_metrics(F.col("text"))).filter(passes(F.col("_metrics"))).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs)
    return _without(docs, groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"))


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents with nothing else."""
    cut = without_repeated_passages(docs.select("doc_id", "text", F.struct("*").alias("row")))
    left = cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return left.select(*(new.get(c, F.col("row")[c]).cast(kind).alias(c) for c, kind in docs.dtypes))


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return _without(docs, find_passages(docs, table(spark, sf_dir, "benchmark")).select("doc_id"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicate_removal),
    ("repeated_passages", repeated_passage_removal),
    ("benchmark_passages", benchmark_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
