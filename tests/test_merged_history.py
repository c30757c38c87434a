"""The scored history merges in place: only the buckets of changed songs are rewritten."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from songmood.plans.corpus_jobs import HISTORY, refresh_current, song_history
from songmood.plans.inputs import Inputs
from songmood.session import OUTPUT_DIR_CONF
from songmood.sources.merged_table import MergedTable
from songmood.sources.search_index import read_bulk_documents
from songmood.sources.tables import SCHEMAS


def files(path):
    """Data files by folder."""
    return {folder: sorted(f for f in names if f.endswith(".parquet")) for folder, _, names in os.walk(path) if "bucket=" in folder}


def test_merge_rewrites_only_the_buckets_of_its_rows(spark, tmp_out):
    table = MergedTable(spark, f"{tmp_out}/t", "k string, n long", "k")
    assert table.read().count() == 0 and table.merge(table.read()) == 0
    assert table.merge(spark.range(5000).select(F.concat(F.lit("k"), "id").alias("k"), F.col("id").alias("n"))) == 5000
    before = files(f"{tmp_out}/t")
    assert len(before) == 16
    # Another session opens the table by its path alone.
    again = MergedTable(spark, f"{tmp_out}/t", "k string, n long", "k")
    assert again.merge(again.read().filter("k in ('k7', 'k8')").withColumn("n", F.col("n") * 100)) == 2
    again.merge(spark.createDataFrame([("new", 1)], "k string, n long"))
    after = files(f"{tmp_out}/t")
    assert 1 <= sum(before[f] != after[f] for f in before) <= 3 and before.keys() == after.keys()
    rows = {r.k: r.n for r in again.read().collect()}
    assert len(rows) == again.read().count() == 5001 and (rows["k7"], rows["k8"], rows["k9"], rows["new"]) == (700, 800, 9, 1)


@pytest.fixture()
def tables(spark, tmp_out):
    """Made-up songs, valences and one playlist."""
    day = datetime(2024, 1, 5)
    rows = {
        "lyrics_catalog": [(1, "Sun", "Ann", "Sun Lyrics\ngood day", day), (2, "Rain", "Bo", "Rain Lyrics\nbad night", day)],
        "valence_lexicon": [(1, "good", 2.0, 0.1, None), (2, "bad", -2.5, 0.1, None)],
        "rule_terms": [("very", "booster", 0.293)],
        "corpus_docs": [(1, day, {"1999": [("Old", "Cy", "good"), ("Old", "Cy", "bad"), (None, "Cy", "bad")]})],
        "playlist_snapshots": [(1, "top", day, [((("Sun", [("Ann",)])),)])],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_out}/{name}.parquet")
    spark.conf.set(OUTPUT_DIR_CONF, f"{tmp_out}/out")
    yield tmp_out
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_refreshes_add_to_the_kept_history(spark, tables):
    def refreshed():
        return {(r.year, r.title, r.artist): (r.lyrics, r.sentiment_compound, r.source) for r in refresh_current(spark, tables).collect()}

    first = refreshed()
    assert first == {("1999", "Old", "Cy"): ("good", 0.4588, "history"), ("1999", None, "Cy"): ("bad", -0.5423, "history"),
                     ("2023", "Sun", "Ann"): ("good day", 0.4588, "playlist")}
    kept = song_history(Inputs(spark, tables)).path
    before = files(kept)
    assert refreshed() == first and files(kept) == before
    # The playlist moves on, and a later document lists a known song with other lyrics.
    later = datetime(2024, 2, 5)
    spark.createDataFrame([(2, "top", later, [((("Rain", [("Bo",)])),)])], SCHEMAS["playlist_snapshots"]).write.mode("append").parquet(f"{tables}/playlist_snapshots.parquet")
    spark.createDataFrame([(2, later, {"1999": [("Old", "Cy", "bad")]})], SCHEMAS["corpus_docs"]).write.mode("append").parquet(f"{tables}/corpus_docs.parquet")
    assert refreshed() == first | {("2023", "Rain", "Bo"): ("bad night", -0.5423, "playlist"), ("1999", "Old", "Cy"): ("bad", -0.5423, "history")}
    (bulk,) = [d for d, _, names in os.walk(f"{tables}/out/search_index") if "_SUCCESS" in names]
    published = read_bulk_documents(spark, bulk, spark.createDataFrame([], HISTORY).select(F.col("song").alias("doc_key"), "title").schema, "doc_key")
    assert sorted(r.title for r in published.collect()) == ["Rain", "Sun"]
