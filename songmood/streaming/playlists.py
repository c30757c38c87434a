"""A scored history of every song that playlists ever listed.

Saved playlist responses arrive as a stream.  Each micro-batch scores only the
songs that the history lacks, so a song stays when playlists drop it, and a
response that is saved twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.operators.catalog import KEYS
from songmood.operators.playlist import keyed_tracks
from songmood.operators.sentiment import SCORE_COLUMNS
from songmood.plans.chart_jobs import scored_pages
from songmood.plans.inputs import Inputs
from songmood.session import output_dir, source_tag
from songmood.sources.playlist import RESPONSE_SCHEMA
from songmood.sources.tables import table_path
from songmood.streaming.batch_log import BatchLog, table_stream

SONG = ["title", "artist"]
FILES_PER_BATCH = 1000
SCORED = "year string, title string, artist string, lyrics string, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS)


class PlaylistHistory:
    """The stream of saved responses (Parquet or JSON files at ``source``) and
    the history it keeps below ``out``, where the next session finds it."""

    def __init__(self, inputs: Inputs, source: str, out: str, file_format: str = "parquet", year: str = "2023",
                 files_per_batch: int = FILES_PER_BATCH):
        self.inputs, self.source, self.out = inputs, source, out.rstrip("/")
        self.file_format, self.year, self.files_per_batch = file_format, year, files_per_batch
        self.songs = BatchLog(inputs.spark, f"{self.out}/songs", SCORED, lambda log: log.dropDuplicates(SONG))
        self.seen = BatchLog(inputs.spark, f"{self.out}/seen", "title string, artist string, first_seen timestamp",
                             lambda log: log.groupBy(*SONG).agg(F.min("first_seen").alias("first_seen")))

    def run(self) -> None:
        """Take in the responses saved since the last run."""
        responses = table_stream(self.inputs.spark, self.source, RESPONSE_SCHEMA, self.files_per_batch, self.file_format)
        (responses.writeStream.foreachBatch(self._take_in).option("checkpointLocation", f"{self.out}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        listed = keyed_tracks(batch)
        self.seen.write(listed.groupBy(*SONG).agg(F.min("fetched_at").alias("first_seen")), batch_id)
        absent = listed.select(*SONG, *KEYS).distinct().join(self.songs.read(before=batch_id).select(*SONG), SONG, "left_anti")
        scored = absent.join(scored_pages(self.inputs, absent), KEYS)
        self.songs.write(scored.select(F.lit(self.year).alias("year"), *SONG, "lyrics", *SCORE_COLUMNS), batch_id)

    def history(self) -> DataFrame:
        """One row per song, with the time of the earliest response that lists it."""
        return self.songs.read().join(self.seen.read(), SONG).select("year", *SONG, "first_seen", "lyrics", *SCORE_COLUMNS)


def accumulate_playlist_history(spark: SparkSession, root: str) -> DataFrame:
    """The scored history of all songs in the playlist responses saved so far."""
    source = table_path(root, "playlist_snapshots")
    kept = PlaylistHistory(Inputs(spark, root), source, output_dir(spark, "playlist_history", source_tag(source)))
    kept.run()
    return kept.history()
