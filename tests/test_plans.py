"""Plan shapes the jobs rely on at scale."""

import re

import pytest

from songmood.operators import sentiment
from songmood.operators.profile import section_rows
from songmood.plans import catalog_jobs, chart_jobs
from songmood.plans.chart_jobs import chart_songs, page_scores, scored_pages
from songmood.plans.inputs import Inputs


@pytest.fixture()
def large_table_planning(spark):
    """Plan as for large tables: no broadcast by size statistics, static plans."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles_on_match_key(plan: str) -> int:
    """Real exchanges on the match key; a reused exchange is not a second shuffle."""
    return sum(1 for line in plan.splitlines()
               if "Exchange hashpartitioning(title_key" in line and "ReusedExchange" not in line)


def test_pages_are_scored_where_the_dedupe_left_them(spark, data_dir, large_table_planning):
    plan = _plan(scored_pages(Inputs(spark, f"{data_dir}/sf0.01")))
    # One shuffle of the catalog by match key; scoring and the join back add none.
    assert _shuffles_on_match_key(plan) == 1
    assert "BroadcastHashJoin" in plan  # the size-checked lexicon


def test_chart_rows_meet_scored_pages_with_one_more_shuffle(spark, data_dir, large_table_planning):
    plan = _plan(chart_songs(Inputs(spark, f"{data_dir}/sf0.01")))
    assert _shuffles_on_match_key(plan) == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The page scores need no join back to the pages.
    assert "SortMergeJoin" not in _plan(page_scores(Inputs(spark, f"{data_dir}/sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_word_contributions_sort_no_tokens(spark, data_dir, large_table_planning):
    plan = _plan(chart_jobs.word_sentiment_contribution_by_year(spark, f"{data_dir}/sf0.01"))
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["top_words_by_year", "decade_top_words", "lexicon_coverage_by_year", "modifier_usage_by_year", "word_frequency_by_year"])
def test_word_counts_hold_no_table_of_pages_and_words(spark, data_dir, large_table_planning, name):
    plan = _plan(getattr(chart_jobs, name)(spark, f"{data_dir}/sf0.01"))
    # Pages are grouped for the dedupe and with their chart years, never with their words.
    assert not re.search(r"keys=\[title_key#\d+, artist_key#\d+, (?!year#)", plan)


def test_neighbours_are_read_by_place(spark, data_dir, large_table_planning):
    # No copy of the token array for each neighbour.
    assert "arrays_zip" not in _plan(page_scores(Inputs(spark, f"{data_dir}/sf0.01")))


def test_longer_texts_are_cut_into_sections_in_more_tasks(spark, monkeypatch):
    pages = spark.createDataFrame([(i, "Song Lyrics\n[Verse]\n" + "good day " * 100) for i in range(40)], "lyric_id long, raw_lyrics string")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert section_rows(pages).rdd.getNumPartitions() == least
    monkeypatch.setattr(sentiment, "PARTITION_BYTES", 40 * 920 // (3 * least))
    assert section_rows(pages).rdd.getNumPartitions() >= 3 * least


@pytest.mark.parametrize("job", [catalog_jobs.section_sentiment, catalog_jobs.section_tag_sentiment,
                                 chart_jobs.section_sentiment_by_tag_and_year])
def test_sections_are_cut_without_sorting_lines(spark, data_dir, large_table_planning, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "Window" not in plan and "collect_list" not in plan


def test_eras_need_no_python_call_for_each_artist(spark, data_dir, large_table_planning):
    assert "FlatMapGroupsInPandas" not in _plan(chart_jobs.sentiment_eras(spark, f"{data_dir}/sf0.01"))


@pytest.mark.parametrize("job", [lambda spark, root: page_scores(Inputs(spark, root)), catalog_jobs.score_songs,
                                 catalog_jobs.section_sentiment])
def test_scoring_is_generated_in_methods_that_the_jvm_compiles(spark, data_dir, large_table_planning, capsys, job):
    job(spark, f"{data_dir}/sf0.01").explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
