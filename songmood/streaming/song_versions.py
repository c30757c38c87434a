"""Every song's lyrics and their sentiment over time.

Lyrics pages arrive as a stream, a song's page again and again. A page whose
lyrics differ from those of the page before starts a new version of the song.
Pages can arrive late and then split a version or start an earlier one, so all
pages of a song are kept together, and a micro-batch works out anew the songs
that it has pages of and rewrites only their buckets of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songmood.functions.text import clean_text, has_text
from songmood.operators.catalog import KEYS, with_keys
from songmood.operators.sentiment import with_scores
from songmood.plans.inputs import Inputs
from songmood.session import output_dir, source_tag
from songmood.sources.merged_table import MergedTable
from songmood.sources.tables import SCHEMAS, table_path
from songmood.streaming.batch_log import table_stream

FILES_PER_BATCH = 1000
PAGE = ["song", *KEYS, "lyric_id", "valid_from", "lyrics_hash", "sentiment_compound"]
#: ``starts`` marks the page that starts a version; ``valid_to`` and ``pages`` are the version's.
KEPT = ("song string, title_key string, artist_key string, lyric_id long, valid_from timestamp, lyrics_hash string, "
        "sentiment_compound double, starts boolean, valid_to timestamp, pages long")


def with_versions(pages: DataFrame) -> DataFrame:
    """``pages`` (all pages of their songs) with their versions."""
    order = Window.partitionBy("song").orderBy("valid_from", "lyric_id")
    # Backwards, so that the next start is the last one seen.
    later = Window.partitionBy("song").orderBy(F.desc("valid_from"), F.desc("lyric_id")).rowsBetween(Window.unboundedPreceding, -1)
    starts = ~F.col("lyrics_hash").eqNullSafe(F.lag("lyrics_hash").over(order))
    return (pages.withColumn("starts", starts)
            .withColumn("version", F.sum(F.col("starts").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("valid_to", F.last(F.when(F.col("starts"), F.col("valid_from")), ignorenulls=True).over(later))
            .withColumn("pages", F.count("*").over(Window.partitionBy("song", "version"))).drop("version"))


class SongVersions:
    """The stream of lyrics pages at ``source`` and the history below ``out``,
    where the next session finds it."""

    def __init__(self, inputs: Inputs, source: str, out: str, files_per_batch: int = FILES_PER_BATCH):
        self.inputs, self.source, self.out, self.files_per_batch = inputs, source, out.rstrip("/"), files_per_batch
        self.kept = MergedTable(inputs.spark, f"{self.out}/pages", KEPT, "song")

    def run(self) -> None:
        """Take in the pages fetched since the last run."""
        pages = table_stream(self.inputs.spark, self.source, SCHEMAS["lyrics_catalog"], self.files_per_batch)
        (pages.writeStream.foreachBatch(self._take_in).option("checkpointLocation", f"{self.out}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        pages = with_keys(batch.filter(has_text(F.col("raw_lyrics")))).dropDuplicates(["lyric_id"]).select(
            F.sha2(F.to_json(F.struct(*KEYS)), 256).alias("song"), *KEYS, "lyric_id", F.col("fetched_at").alias("valid_from"),
            clean_text(F.col("raw_lyrics")).alias("lyrics"))
        fresh = (with_scores(pages, self.inputs.lexicon, self.inputs.rules, "lyric_id", "lyrics")
                 .withColumn("lyrics_hash", F.sha2("lyrics", 256)).select(*PAGE).checkpoint())
        # A batch that Spark replays finds its own pages, which it replaces.
        others = self.kept.rows_of(fresh).select(*PAGE).join(fresh.select("lyric_id"), "lyric_id", "left_anti")
        self.kept.merge(with_versions(fresh.unionByName(others)))

    def history(self) -> DataFrame:
        """One row per version; the current one has no ``valid_to``."""
        return self.kept.read().filter("starts").select(*KEYS, "lyric_id", "valid_from", "valid_to", "pages", "sentiment_compound")


def song_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every song after all lyrics pages fetched so far."""
    inp, source = Inputs(spark, root), table_path(root, "lyrics_catalog")
    versions = SongVersions(inp, source, output_dir(spark, "song_versions", source_tag(source), inp.scoring_tag()))
    versions.run()
    return versions.history()
