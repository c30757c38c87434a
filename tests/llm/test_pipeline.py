"""Each pipeline stage removes what it should from small made-up documents, and nothing else."""

import random

import pytest

from songmood.llm.repetition import quality_report

pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(pipeline.STAGES)


def prose(rng, n):
    return " ".join(f"word{rng.randint(0, 5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(11)
    return [prose(rng, 150) for _ in range(6)]


def documents(spark, texts):
    """With columns that the operators name themselves, and none for the length."""
    rows = [(i, t, "kept", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, row int")


def after(stage, spark, docs, folder=""):
    left = STAGES[stage](spark, docs, folder)
    assert left.columns == docs.columns
    rows = left.collect()
    assert all(r.n_words == "kept" and r.row == -r.doc_id for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_repetitive_and_short_documents_go(spark, clean):
    docs = documents(spark, [*clean, None, "too short", "the same eight words again and again here " * 20])
    assert after("quality_rules", spark, docs) == dict(enumerate(clean))


def test_one_of_each_group_of_copies_stays(spark, clean):
    copy = clean[2].split()
    copy[140] = "other"
    docs = documents(spark, [*clean, clean[0], clean[2]])
    assert after("near_duplicates", spark, docs) == dict(enumerate(clean))


def test_repeated_passages_are_cut(spark, clean):
    passage = " ".join(clean[1].split()[20:90])
    docs = documents(spark, [*clean, f"before {passage} after", passage, None])
    assert after("repeated_passages", spark, docs) == dict(enumerate(clean)) | {6: "before after", 8: None}


def test_documents_with_benchmark_passages_go(spark, clean, tmp_path):
    item = prose(random.Random(5), 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [*clean, f"{clean[0][:200]} {item} {clean[1][:200]}"])
    assert after("benchmark_passages", spark, docs, str(tmp_path)) == dict(enumerate(clean))


def test_character_counts_follow_the_text(spark, clean):
    docs = spark.createDataFrame([(1, clean[0], 7), (2, "new " + clean[0], 8)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in STAGES["repeated_passages"](spark, docs, "").collect()}
    assert got == {1: (clean[0], 7), 2: ("new", 3)}


def test_the_whole_pipeline_keeps_clean_documents(spark, data_dir):
    packed = pipeline.run(spark, f"{data_dir}/sf0.001")
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    report = quality_report(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    kept = {r.doc_id for r in report.filter("kept").collect()}
    assert ids <= kept and len(ids) > 0.7 * len(kept)
