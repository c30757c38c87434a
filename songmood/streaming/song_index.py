"""A search index with one scored document per song, kept current from a stream.

Corpus documents list the same song many times over.  The newest listing of a
song replaces its document, in whatever order the listings arrive; only songs
that a micro-batch changes are scored and sent to the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songmood.operators.chart import song_id
from songmood.operators.corpus import explode_songs
from songmood.operators.sentiment import SCORE_COLUMNS, with_scores
from songmood.plans.inputs import Inputs
from songmood.session import output_dir, source_tag
from songmood.sources.search_index import index_name, index_options, write_search_index
from songmood.sources.tables import SCHEMAS, table_path
from songmood.streaming.batch_log import BatchLog, table_stream

FILES_PER_BATCH = 1000
DOCUMENT = ["song_id", "year", "title", "artist", "doc_id", "lyrics", *SCORE_COLUMNS]
KEPT = ("song_id string, place struct<written_at:timestamp,doc_id:long,before:int>, year string, title string, artist string, "
        "doc_id long, lyrics string, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS))


def newest(listings: DataFrame) -> DataFrame:
    """The listing of each song with the greatest ``place``."""
    rest = [c for c in listings.columns if c not in ("song_id", "place")]
    return (listings.groupBy("song_id").agg(F.max("place").alias("place"), F.max_by(F.struct(*rest), "place").alias("b"))
            .select("song_id", "place", "b.*"))


def song_listings(docs: DataFrame) -> DataFrame:
    """Every listed song that has a title and an artist, with its id and its
    place in time: later documents first, then earlier places in a list."""
    # The document's id and time travel together through the explode.
    songs = explode_songs(docs.select(F.struct("written_at", "doc_id").alias("doc_id"), "corpus"))
    place = F.struct("doc_id.written_at", "doc_id.doc_id", (-F.col("position")).alias("before"))
    return (songs.filter(F.col("title").isNotNull() & F.col("artist").isNotNull())
            .select(song_id(F.col("year"), F.col("title"), F.col("artist")).alias("song_id"), place.alias("place"),
                    "year", "title", "artist", "doc_id.doc_id", "lyrics"))


class SongIndex:
    """The stream of corpus documents at ``source`` and the index's documents below ``out``."""

    def __init__(self, inputs: Inputs, source: str, out: str, files_per_batch: int = FILES_PER_BATCH):
        self.inputs, self.source, self.out, self.files_per_batch = inputs, source, out.rstrip("/"), files_per_batch
        self.kept = BatchLog(inputs.spark, f"{self.out}/documents", KEPT, newest)

    def run(self) -> None:
        """Take in the documents written since the last run."""
        docs = table_stream(self.inputs.spark, self.source, SCHEMAS["corpus_docs"], self.files_per_batch)
        (docs.writeStream.foreachBatch(self._take_in).option("checkpointLocation", f"{self.out}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.inputs.spark
        held = self.kept.read(before=batch_id).select("song_id", F.col("place").alias("held"))
        changed = (newest(song_listings(batch)).join(held, "song_id", "left")
                   .filter(F.col("held").isNull() | (F.col("place") > F.col("held"))).drop("held"))
        path = f"{self.out}/changed/batch_id={batch_id}"
        with_scores(changed, self.inputs.lexicon, self.inputs.rules, "song_id", "lyrics").write.mode("overwrite").parquet(path)
        scored = spark.read.schema(KEPT).parquet(path)
        write_search_index(scored.select(*DOCUMENT), "song_id", index_name(spark), f"{self.out}/bulk/batch_id={batch_id}", index_options(spark))
        self.kept.write(scored, batch_id)

    def documents(self) -> DataFrame:
        return self.kept.read().select(*DOCUMENT)


def sync_song_index(spark: SparkSession, root: str) -> DataFrame:
    """The index's documents after all corpus documents written so far."""
    source = table_path(root, "corpus_docs")
    index = SongIndex(Inputs(spark, root), source, output_dir(spark, "song_index", source_tag(source)))
    index.run()
    return index.documents()
