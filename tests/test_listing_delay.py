"""The delay from release to listing: any order of arrival and any restart give one result."""

import os
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from songmood.sources.playlist import RESPONSE_SCHEMA
from songmood.streaming.batch_log import table_stream
from songmood.streaming.listing_delay import ListingDelay

RELEASES = "title string, artist string, released_at timestamp"
START = datetime(2024, 1, 1)


def day(n):
    return START + timedelta(days=n)


def test_late_rows_and_restarts_change_nothing(spark, tmp_out):
    """Made-up releases and playlist responses, fed in steps."""
    def feed(releases, listings):
        if releases:
            spark.createDataFrame(releases, RELEASES).coalesce(1).write.mode("append").parquet(f"{tmp_out}/releases")
        rows = [(k, "top", at, [((title, [(artist,)]),) for title, artist in songs]) for k, (at, songs) in enumerate(listings)]
        if rows:
            spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/responses")
        return read()

    def read():
        delay = ListingDelay(spark, f"{tmp_out}/out")
        delay.run(table_stream(spark, f"{tmp_out}/releases", StructType.fromDDL(RELEASES), 1), table_stream(spark, f"{tmp_out}/responses", RESPONSE_SCHEMA, 1))
        return {(r.title_key, r.artist_key): (r.released_at, r.first_listed, r.days) for r in delay.delays().collect()}

    for name in ("releases", "responses"):
        os.makedirs(f"{tmp_out}/{name}")
    sun, rain = ("sun", "ann"), ("rain", "bo")
    first = feed([("Sun", "Ann feat. Cy", day(10)), ("Rain", "Bo", day(0)), ("...", "Bo", day(0)), (None, "Bo", day(0))],
                 [(day(5), [("sun!", "ANN")]), (day(12.5), [("Sun", "Ann"), ("Unreleased", "Di")]), (day(90), [("Rain", "Bo")])])
    assert first == {sun: (day(10), day(12.5), 2.5), rain: (day(0), day(90), 90.0)}
    assert read() == first
    # An earlier release arrives late, and so does an earlier listing; a replay adds nothing.
    assert feed([("SUN", "Ann & Di", day(4)), ("Rain", "Bo", day(0))], []) == first | {sun: (day(4), day(5), 1.0)}
    assert feed([("Rain", "Bo", day(-1))], [(day(4.25), [("Sun", "Ann")])]) == {sun: (day(4), day(4.25), 0.25), rain: (day(-1), None, None)}
