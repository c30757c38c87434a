"""How long new songs take from their release to their first playlist listing.

Releases and playlist responses arrive as two streams, each with a checkpoint
of its own.  Either side of a song may come first and any time late: an earlier
release that turns up after a year still changes which listing counts.  A join
of the streams would have to drop late rows or hold every pair, so the streams
only keep two small logs (the first release of a song, the times it was
listed) and the delay is worked out from these when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.operators.catalog import KEYS, song_keys
from songmood.operators.playlist import tracks_with_times
from songmood.session import output_dir, source_tag
from songmood.sources.playlist import RESPONSE_SCHEMA
from songmood.sources.tables import SCHEMAS, table_path
from songmood.streaming.batch_log import BatchLog, table_stream

WITHIN_DAYS = 90
DAY_MICROS = 86_400_000_000
FILES_PER_BATCH = 1000
SONG = "title_key string, artist_key string"


class ListingDelay:
    """The two logs below ``out``, where the next session finds them."""

    def __init__(self, spark: SparkSession, out: str):
        self.out = out.rstrip("/")
        self.released = BatchLog(spark, f"{self.out}/released", f"{SONG}, released_at timestamp",
                                 lambda log: log.groupBy(*KEYS).agg(F.min("released_at").alias("released_at")))
        self.listed = BatchLog(spark, f"{self.out}/listed", f"{SONG}, fetched_at timestamp", lambda log: log.distinct())

    def run(self, releases: DataFrame, snapshots: DataFrame) -> None:
        """Take in what is new on the streams of releases (title, artist,
        released_at) and of playlist responses."""
        def release(batch: DataFrame, batch_id: int) -> None:
            self.released.write(self.released.merge(song_keys(batch).select(*KEYS, "released_at")), batch_id)

        def listing(batch: DataFrame, batch_id: int) -> None:
            self.listed.write(song_keys(tracks_with_times(batch)).select(*KEYS, "fetched_at").distinct(), batch_id)

        started = [stream.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{self.out}/checkpoint_{name}")
                   .trigger(availableNow=True).start() for name, stream, take_in in (("released", releases, release), ("listed", snapshots, listing))]
        for query in started:
            query.awaitTermination()

    def delays(self, within_days: int = WITHIN_DAYS) -> DataFrame:
        """(title_key, artist_key, released_at, first_listed, days) of every released
        song; nulls if no playlist lists it within the days after its release."""
        released = self.released.read()
        micros = F.unix_micros("fetched_at") - F.unix_micros("released_at")
        first = (released.join(self.listed.read(), KEYS).filter(micros.between(0, within_days * DAY_MICROS))
                 .groupBy(*KEYS).agg(F.min("fetched_at").alias("first_listed")))
        days = (F.unix_micros("first_listed") - F.unix_micros("released_at")) / F.lit(float(DAY_MICROS))
        return released.join(first, KEYS, "left").select(*KEYS, "released_at", "first_listed", days.alias("days"))


def releases_and_listings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The streams of new releases and of playlist responses of a tables folder."""
    releases = table_stream(spark, table_path(root, "release_events"), SCHEMAS["release_events"], FILES_PER_BATCH)
    snapshots = table_stream(spark, table_path(root, "playlist_snapshots"), RESPONSE_SCHEMA, FILES_PER_BATCH)
    return releases.select("title", "artist", "released_at"), snapshots


def release_to_playlist_delay(spark: SparkSession, root: str) -> DataFrame:
    """Days from the release of each new song to its first playlist listing."""
    delay = ListingDelay(spark, output_dir(spark, "listing_delay", source_tag(root)))
    delay.run(*releases_and_listings(spark, root))
    return delay.delays()
