"""Judges web addresses by explicit rules and by association rules learnt from labels.

FP-growth finds combinations of address tokens (parts of the host, folders,
file type, query names) that go with a label often enough. A rule is looked up
by the rarest of its tokens, so an address meets only rules that it can fit,
and each distinct set of tokens is judged once, however many pages share it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songmood.operators.common import broadcast_if_small

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.5
ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths with this beginning."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for null and for addresses without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def explicit_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    fits = [F.when(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of an address, without numbers; sorted."""
    marked = lambda mark, parts: F.transform(parts, lambda x: F.concat(F.lit(mark), x))
    parts = F.split(path, r"[/.]+")
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    # Hyphenated host names count as a whole and by their words.
    host = F.regexp_replace(host, r":\d*$", "")
    hosts = F.concat(F.split(host, r"\."), F.split(host, r"[.-]"))
    found = F.concat(marked("host:", hosts), marked("path:", parts), marked("query:", names))
    return F.array_sort(F.array_distinct(F.filter(found, lambda x: ~x.rlike(r":\d*$"))))


def joined_tokens(labelled: DataFrame) -> DataFrame:
    """(token, item): tokens that always occur together, with the first of them.

    Each says as much as any combination of them, but FP-growth would make a rule
    of every combination, so the first stands for all."""
    where = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(38,0)").alias("h"))
    places = where.groupBy("token").agg(F.count("*").alias("n"), F.sum("h").alias("sum"))
    first = F.min("token").over(Window.partitionBy("n", "sum"))
    return places.select("token", first.alias("item")).filter("token != item")


def with_items(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with their distinct ``items``: the tokens, joined ones by their first."""
    sets = rows.select("tokens").distinct()
    items = (sets.select("tokens", F.explode("tokens").alias("token")).join(broadcast_if_small(joined), "token", "left")
             .groupBy("tokens").agg(F.array_sort(F.collect_set(F.coalesce("item", "token"))).alias("items")))
    return rows.join(items, "tokens", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))


def learn_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support): token sets after which ``verdict``
    (a column of ``labelled``, beside ``items``) holds often enough. A set that
    occurs with at least ``min_support`` of the rows bounds their number."""
    baskets = labelled.select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.filter(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda x: x.startswith("verdict:")))
            .select(F.col("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support"))


def judge_tokens(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict) for the sets (tokens, items) whose items fit a rule; the surest decides."""
    sets = token_sets.select("tokens", "items")
    used = sets.select(F.explode("items").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    numbered = rules.select(F.struct("confidence", "support", "verdict").alias("rule"), F.col("tokens").alias("needed"))
    index = (numbered.select("rule", "needed", F.explode("needed").alias("token")).join(used, "token")
             .groupBy("rule", "needed").agg(F.min_by("token", F.struct("uses", "token")).alias("token")))
    hits = (sets.select("tokens", "items", F.explode("items").alias("token")).join(broadcast_if_small(index), "token")
            .filter(F.size(F.array_except("needed", "items")) == 0))
    return hits.groupBy("tokens").agg(F.max("rule").alias("rule")).select("tokens", "rule.verdict")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``labelled`` has the columns ``url`` and ``verdict``. Where no explicit rule
    fits, the learnt rules decide, and an address that fits none is allowed.
    """
    def with_tokens(rows: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        parsed = rows.select(*columns, "url", host.alias("host"), path.alias("path"))
        return parsed.select(*columns, "host", "path", tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))

    judged = with_tokens(pages, "page_id")
    taught = with_tokens(labelled, "verdict")
    joined = joined_tokens(taught).checkpoint()
    learnt_rules = learn_rules(with_items(taught, joined)).checkpoint()
    learnt = judge_tokens(with_items(judged.select("tokens").distinct(), joined), learnt_rules).withColumnRenamed("verdict", "learnt")
    explicit = explicit_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(broadcast_if_small(learnt), "tokens", "left")
            .select("page_id", "host", "path", explicit["rule"].alias("rule"),
                    F.coalesce(explicit["verdict"], "learnt", F.lit(ALLOW)).alias("verdict")))
