"""The release stream equals the batch result, also across a stop and restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from songmood.functions.text import clean_text, has_text
from songmood.operators.sentiment import with_scores
from songmood.plans.inputs import Inputs
from songmood.sources.tables import read_table
from songmood.streaming.releases import ReleasePipeline


def _split_source(spark, tables, folder, parts):
    """Write the release table as ``parts`` files in file order, to feed the stream."""
    events = read_table(spark, tables, "release_events").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("arrived_at", "event_id")))
    paths = []
    for k in range(1, parts + 1):
        p = f"{folder}/part{k}"
        events.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(p)
        (data,) = [f for f in os.listdir(p) if f.endswith(".parquet")]
        paths.append((f"{p}/{data}", f"events-{k}.parquet"))
    return paths


def _batch_scores(spark, tables, inp):
    ev = read_table(spark, tables, "release_events").dropDuplicates(["event_id"])
    songs = ev.filter(has_text(F.col("raw_lyrics"))).select(
        "event_id", "released_at", F.date_format("released_at", "yyyy").alias("year"),
        "title", "artist", clean_text(F.col("raw_lyrics")).alias("lyrics"))
    return with_scores(songs, inp.lexicon, inp.rules, "event_id", "lyrics").select(
        "event_id", "released_at", "year", "title", "artist", "lyrics",
        "sentiment_neg", "sentiment_neu", "sentiment_pos", "sentiment_compound")


@pytest.mark.parametrize("scale", ["odd"])
def test_stream_equals_batch_across_restart(spark, data_dir, tmp_out, scale):
    tables = f"{data_dir}/{scale}"
    inp = Inputs(spark, tables)
    src = f"{tmp_out}/source"
    os.makedirs(src)
    staged = _split_source(spark, tables, f"{tmp_out}/staged", 3)
    out = f"{tmp_out}/pipeline"

    # First run sees two files, one per micro-batch; then it stops.
    for path, name in staged[:2]:
        os.rename(path, f"{src}/{name}")
    ReleasePipeline(spark, src, out, inp.lexicon, inp.rules, max_files_per_trigger=1).run()
    # The third file arrives; a new run resumes from the checkpoint.
    os.rename(staged[2][0], f"{src}/{staged[2][1]}")
    pipe = ReleasePipeline(spark, src, out, inp.lexicon, inp.rules, max_files_per_trigger=1)
    pipe.run()
    # A rerun with nothing new changes nothing.
    pipe.run()

    got = sorted(tuple(r) for r in pipe.scored().collect())
    want = sorted(tuple(r) for r in _batch_scores(spark, tables, inp).collect())
    assert got == want

    events = pipe.events()
    assert events.count() == events.select("event_id").distinct().count()
    assert events.count() == read_table(spark, tables, "release_events").select("event_id").distinct().count()

    years = {r.year: (r.n_songs, r.avg_compound) for r in pipe.year_sentiment().collect()}
    batch = _batch_scores(spark, tables, inp).filter(F.col("sentiment_compound").isNotNull())
    want_years = {r.year: (r.n, r.a) for r in batch.groupBy("year").agg(
        F.count("*").alias("n"), F.avg("sentiment_compound").alias("a")).collect()}
    assert years.keys() == want_years.keys()
    for y in years:
        assert years[y][0] == want_years[y][0]
        assert years[y][1] == pytest.approx(want_years[y][1], abs=1e-9)

    latest = pipe.latest_releases()
    assert latest.count() == latest.select("title_key", "artist_key").distinct().count()
    total_versions = latest.agg(F.sum("versions")).first()[0]
    assert total_versions == events.count()

    days = pipe.daily_sentiment()
    assert days.agg(F.sum("n_songs")).first()[0] == batch.count()
