"""File readers: chart CSV, lexicon TSV, saved playlist JSON."""

import json

from songmood.operators.chart import split_bad_rows
from songmood.operators.playlist import playlist_tracks
from songmood.sources.chart import read_chart_csv
from songmood.sources.lexicon import read_lexicon, read_lexicon_tsv
from songmood.sources.playlist import read_playlist, read_playlist_json


def test_chart_csv_with_bom_crlf_quotes_and_extra_fields(spark, tmp_out):
    # Chart lines made up for the test, written as a headerless CSV with a
    # byte-order mark and CRLF line ends.
    lines = [
        "1962,'Paper Moon Road',Ana Vale",
        "1962,'Can't Stop Rollin'',Béa Lune featuring Kit",
        "1968,'Salt  Smoke',Kit,ignored extra field",
        "1968,'No Artist Field'",
    ]
    path = f"{tmp_out}/chart.csv"
    with open(path, "wb") as f:
        f.write(("﻿" + "\r\n".join(lines) + "\r\n").encode("utf-8"))
    rows = sorted(read_chart_csv(spark, path).collect(), key=lambda r: r.entry_id)
    assert [(r.year, r.title, r.artist) for r in rows] == [
        ("1962", "Paper Moon Road", "Ana Vale"),
        ("1962", "Can't Stop Rollin'", "Béa Lune featuring Kit"),
        ("1968", "Salt  Smoke", "Kit"),
        ("1968", "No Artist Field", None),
    ]
    flagged = {r.title: r.reason for r in split_bad_rows(read_chart_csv(spark, path)).collect()}
    assert flagged["No Artist Field"] == "missing artist" and flagged["Salt  Smoke"] is None


def test_lexicon_tsv_last_definition_wins(spark, tmp_out):
    # Valences made up for the test.
    path = f"{tmp_out}/lexicon.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("good\t1.9\t0.9\t[2, 2, 1]\n")
        f.write(':"\t-0.5\t0.3\t[0, -1]\n')
        f.write("good\t2.0\t0.8\t[2, 2, 2]\n")
    lines = read_lexicon_tsv(spark, path)
    assert sorted((r.token, r.valence) for r in read_lexicon(lines).collect()) == [(':"', -0.5), ("good", 2.0)]
    assert [r.ratings for r in lines.orderBy("line_no").collect()][0] == [2, 2, 1]


def test_playlist_json_first_artist_and_nulls(spark, tmp_out):
    # A saved response made up for the test.
    response = {"snapshot_id": 7, "playlist": "p" * 22, "fetched_at": "2023-05-01T10:00:00Z", "items": [
        {"track": {"name": "Salt, Smoke", "artists": [{"name": "Kit"}, {"name": "Ana Vale"}]}},
        {"track": {"name": "Nobody", "artists": []}},
        {"track": None},
    ]}
    path = f"{tmp_out}/playlist.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps(response) + "\n" + json.dumps(response) + "\n")
    snaps = read_playlist_json(spark, path)
    assert [(r.snapshot_id, r.n_items) for r in read_playlist(snaps).collect()] == [(7, 3)]
    tracks = sorted(playlist_tracks(snaps.dropDuplicates(["snapshot_id"])).collect(), key=lambda r: r.position)
    assert [(r.position, r.title, r.artist) for r in tracks] == [(0, "Salt, Smoke", "Kit"), (1, "Nobody", None),
                                                                  (2, None, None)]


def test_bulk_lines_pair_action_with_document(spark, tmp_out):
    from songmood.sources.search_index import read_bulk_documents, write_search_index
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("doc_key", T.StringType()), T.StructField("lyrics", T.StringType())])
    docs = spark.createDataFrame([("1-1962-0", "good day"), ("1-1962-1", None)], schema)
    path = f"{tmp_out}/bulk"
    write_search_index(docs, "doc_key", "songs", path)
    write_search_index(docs, "doc_key", "songs", path)  # a rerun replaces, it does not add
    lines = [r.value for r in spark.read.text(path).collect()]
    actions = [json.loads(x) for x in lines if x.startswith('{"index"')]
    assert sorted(a["index"]["_id"] for a in actions) == ["1-1962-0", "1-1962-1"]
    assert all(a["index"]["_index"] == "songs" for a in actions)
    back = sorted(tuple(r) for r in read_bulk_documents(spark, path, schema, "doc_key").collect())
    assert back == [("1-1962-0", "good day"), ("1-1962-1", None)]


def test_broadcast_only_within_bound(spark):
    from songmood.operators.common import broadcast_if_small

    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, max_rows=9)._jdf.queryExecution().analyzed().toString().lower()
