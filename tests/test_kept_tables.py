"""Tables that streams keep between runs: playlist history and song index."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from songmood.plans.inputs import Inputs
from songmood.sources.corpus import read_corpus
from songmood.sources.tables import SCHEMAS
from songmood.streaming.batch_log import BatchLog
from songmood.streaming.playlists import PlaylistHistory
from songmood.streaming.song_index import SongIndex


def at(day):
    return datetime(2024, 1, day)


@pytest.fixture()
def inputs(spark, tmp_out):
    """Made-up songs and valences."""
    tables = {
        "lyrics_catalog": [(1, "Sun", "Ann", "Sun Lyrics\ngood day", at(1)), (2, "Rain", "Bo", "Rain Lyrics\nbad night", at(1)), (3, "Void", "Cy", None, at(1))],
        "valence_lexicon": [(1, "good", 2.0, 0.1, None), (2, "bad", -2.5, 0.1, None)],
        "rule_terms": [("very", "booster", 0.293)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_out}/{name}.parquet")
    return Inputs(spark, tmp_out)


def test_log_folds_and_a_replayed_batch_adds_nothing(spark, tmp_out):
    log = BatchLog(spark, f"{tmp_out}/log", "k string, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold_every=3)
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6]:
        log.write(spark.createDataFrame([("a", 1), (f"b{batch}", 1)], log.schema), batch)
    assert {r.k: r.n for r in log.read().collect()} == {"a": 7, **{f"b{k}": 1 for k in range(7)}}
    assert {r.k: r.n for r in log.read(before=4).filter("k = 'a'").collect()} == {"a": 4}


def test_playlist_history_keeps_dropped_songs_and_the_earliest_time(inputs, tmp_out):
    def save(number, day, *songs):
        items = [{"track": {"name": t, "artists": [{"name": a}]}} for t, a in songs]
        os.makedirs(f"{tmp_out}/responses", exist_ok=True)
        with open(f"{tmp_out}/responses/{number}-{day}.json", "w") as f:
            f.write(json.dumps({"snapshot_id": number, "playlist": "top", "fetched_at": f"2024-01-{day:02}T00:00:00Z", "items": items}))

    def rerun():
        kept = PlaylistHistory(inputs, f"{tmp_out}/responses", f"{tmp_out}/history", "json", files_per_batch=1)
        kept.run()
        return {(r.title, r.artist): (r.first_seen, r.lyrics, r.sentiment_compound) for r in kept.history().collect()}

    save(1, 9, ("Sun", "Ann"), ("Void", "Cy"), ("Unknown", "Di"), (None, "Ann"))
    first = rerun()
    assert first == {("Sun", "Ann"): (at(9), "good day", 0.4588)}
    save(2, 5, ("Rain", "Bo"), ("Sun", "Ann"))
    save(3, 12, ("Rain", "Bo"))
    later = rerun()
    assert later == {("Sun", "Ann"): (at(5), "good day", 0.4588), ("Rain", "Bo"): (at(5), "bad night", -0.5423)}
    assert rerun() == later


def test_song_index_holds_the_newest_listing(spark, inputs, tmp_out):
    def write(doc_id, day, songs):
        rows = [(doc_id, at(day), {"1999": songs})]
        spark.createDataFrame(rows, SCHEMAS["corpus_docs"]).coalesce(1).write.mode("append").parquet(f"{tmp_out}/docs")

    def rerun():
        index = SongIndex(inputs, f"{tmp_out}/docs", f"{tmp_out}/index")
        index.run()
        return {r.title: (r.doc_id, r.lyrics, r.sentiment_compound) for r in index.documents().collect()}

    write(5, 5, [("Sun", "Ann", "good day"), ("Sun", "Ann", "bad night"), ("Sun", None, "good")])
    assert rerun() == {"Sun": (5, "good day", 0.4588)}
    write(9, 2, [("Sun", "Ann", "bad night"), ("Rain", "Bo", None)])
    assert rerun() == {"Sun": (5, "good day", 0.4588), "Rain": (9, None, None)}
    write(6, 8, [("Sun", "Ann", "bad night")])
    assert rerun()["Sun"] == rerun()["Sun"] == (6, "bad night", -0.5423)


def test_wide_corpus_has_a_column_for_each_year(spark):
    rows = [(1, at(1), {"1962": [("Sun", "Ann", "good day"), None], "1999": []}), (2, at(1), None)]
    got = read_corpus(spark.createDataFrame(rows, SCHEMAS["corpus_docs"]), ["1962", "1999", "2000"]).orderBy("doc_id").collect()
    assert got[0]["1962"] == [("Ann", "good day", "Sun"), None]
    assert (got[0]["1999"], got[0]["2000"]) == ([], None) and got[1]["1962"] is None
