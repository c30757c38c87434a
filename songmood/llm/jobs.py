"""The corpus jobs: each reads whole tables below a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.llm import (
    decontamination, language_model, licenses, lines, main_text, near_duplicates, packing, passages, repetition, sharding,
    spelling, url_rules, whitening,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition metrics of every document and whether it is worth training on.

    A document with fewer than 20 words, or with over 30 % of its words in
    repeated windows of 8, fails whatever else the rules say.
    """
    report = repetition.quality_report(table(spark, root, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (report.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("kept")))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier one has are cut."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    kept = passages.without_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once lines that three documents or more have are
    dropped from all but one of them."""
    kept = lines.without_common_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents with the frequent word that each is a variant of."""
    return spelling.spelling_variants(spelling.word_occurrences(table(spark, root, "documents")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings as uncorrelated components of variance 1."""
    return whitening.whiten(table(spark, root, "embeddings"), "embedding").rows


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every tokenized document in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(table(spark, root, "documents"), held_out)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in 40 shards with nearly equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = table(spark, root, "documents").select(
        F.xxhash64(text).alias("key"), F.col("doc_id").alias("tie"),
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_by_size(records, 40).select(
        F.col("tie").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    found = main_text.extract_main_text(table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages that documents contain, edited ones included."""
    return decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


URL_RULES = [
    url_rules.UrlRule("block", "net", "/"),
    url_rules.UrlRule("allow", "example.net", "/en/"),
    url_rules.UrlRule("block", "example.com", "/de/"),
    url_rules.UrlRule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page. The document that a page shows is named in its
    address; pages of toxic or poor documents teach what to block."""
    pages = table(spark, root, "pages").select("page_id", "url")
    labels = table(spark, root, "labels")
    shown = pages.withColumn("doc_id", F.regexp_extract("url", r"://[^/?#]*/\w+/(\d{1,18})\b", 1).try_cast("long"))
    bad = F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False))
    labelled = shown.join(labels, "doc_id").select("url", F.when(bad, "block").otherwise("allow").alias("verdict"))
    return url_rules.judge_urls(pages, labelled, URL_RULES)
