"""Finds license notices with ordered signature rules, in SQL functions alone.

A cheap search for license vocabulary decides which texts are looked at, and a
keyword which rules are tried on them. Detections are sorted by place, longer
and higher-ranked ones first; one that lies inside an earlier one is dropped,
so "GNU General Public License v3" doesn't also report its shorter names.
Everything happens within the document's row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.llm.license_rules import Rule, signature_rules

#: Letters, digits and everything beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every signature rule and phrase needs one of these.
GATE = (r"(?i)licen[cs]e|GPL|clause\s+BSD|CC0|creative\s*commons|no\s+attribution|public\s+domain|proprietary|rights\s+reserved"
        r"|permission|redistribution|endorse|advertising\s+materials|held\s+liable")
#: Phrases that always count, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
BASE_CONFIDENCE = 0.6


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "+"))


def _spans(text: Column, rule: Column) -> Column:
    """All matches of a rule as (start, last, rank, detail, label, confidence): the
    texts between and the matches themselves add up to their places."""
    steps = F.zip_with(F.split(text, rule["regex"], -1), F.regexp_extract_all(text, rule["regex"], F.lit(0)),
                       lambda between, match: F.struct(F.length(between).alias("between"), F.length(match).alias("match")))
    kind = "array<struct<start:int,last:int,rank:int,detail:int,label:string,confidence:double>>"

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["between"]
        end = start + s["match"]
        # Negative numbers sort longer and higher-ranked matches first, and "gpl-2.0" before "gpl".
        match = F.struct(start.alias("start"), (-end).alias("last"), (-rule["priority"]).alias("rank"), (-F.length(rule["label"])).alias("detail"),
                         rule["label"].alias("label"), rule["confidence"].alias("confidence"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match).cast(kind)).alias("found"))

    return F.aggregate(F.filter(steps, lambda s: s["match"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), step, lambda done: done["found"])


def detections(text: Column, rules: list[Rule]) -> Column:
    """The matches that no other contains, as an array of (label, confidence)."""
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in rule._asdict().items())) for rule in rules))
    tried = F.filter(table, lambda rule: F.contains(F.lower(text), rule["keyword"]))
    ordered = F.array_sort(F.flatten(F.transform(tried, lambda rule: _spans(text, rule))))
    kind = "array<struct<label:string,confidence:double>>"

    def step(done: Column, d: Column) -> Column:
        match = F.struct(d["label"].alias("label"), d["confidence"].alias("confidence"))
        kept = F.struct((-d["last"]).alias("reached"), F.concat(done["kept"], F.array(match).cast(kind)).alias("kept"))
        return F.when(-d["last"] > done["reached"], kept).otherwise(done)

    return F.aggregate(ordered, F.struct(F.lit(0).alias("reached"), F.array().cast(kind).alias("kept")), step, lambda done: done["kept"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document: n_words; how often the ``PHRASES`` occur (n_base) and
    the words where the first and the last begin; their labels; all labels;
    and the confidence of the surest detection (0 without any).

    A null text is empty: no words, no labels.
    """
    phrase = "(?i)(?<!{w})(?:{p})(?!{w})".format(w=WORD, p="|".join(p.replace(" ", GAP) for p in PHRASES))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    looked_at = F.col("text").rlike(GATE)
    for keyword in {rule.keyword for rule in rules or ()}:
        looked_at |= F.contains(F.lower("text"), F.lit(keyword))
    rows = rows.withColumns({"n_words": count_words(F.col("text")).cast("long"), "gated": looked_at})
    gated = lambda value: F.when(F.col("gated"), value)
    rows = rows.withColumns({
        "between": gated(F.split("text", phrase, -1)),
        "places": gated(F.regexp_extract_all("text", F.lit(phrase), F.lit(0))),
        "found": gated(detections(F.col("text"), rules or signature_rules())),
    })
    some = F.size("places") > 0
    last = F.col("n_words") - count_words(F.element_at("between", -1)) - count_words(F.try_element_at("places", F.lit(-1)))
    said = F.transform("places", lambda p: F.lower(F.regexp_replace(p, GAP, " ")))
    base = F.array_sort(F.filter(F.array(*(F.when(F.array_contains(said, p), label) for p, label in PHRASES.items())), lambda x: x.isNotNull()))
    rows = rows.select("doc_id", "n_words", F.when(some, F.size("places")).otherwise(0).cast("long").alias("n_base"),
                       F.when(some, count_words(F.element_at("between", 1))).cast("long").alias("first_word"),
                       F.when(some, last).cast("long").alias("last_word"),
                       F.when(some, base).otherwise(F.array().cast("array<string>")).alias("base"),
                       F.coalesce("found", F.array().cast("array<struct<label:string,confidence:double>>")).alias("found"))
    labels = F.array_sort(F.array_union("base", F.col("found.label")))
    surest = F.greatest(F.coalesce(F.array_max("found.confidence"), F.lit(0.0)), F.when(F.size("base") > 0, BASE_CONFIDENCE).otherwise(0.0))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                       F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), surest.alias("score"))
