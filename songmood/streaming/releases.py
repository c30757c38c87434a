"""Scoring newly released songs from a stream, exactly once.

One streaming query feeds every release output:

    readStream (declared schema, file order)
      -> dropDuplicates(event_id)          stateful, checkpointed: a replayed
                                           event is dropped however late
      -> foreachBatch(batch, batch_id):
           events/batch_id=N/    the distinct new events
           scored/batch_id=N/    cleaned and scored songs (batch scorer)
           upserts/batch_id=N/   per song key: latest release of the batch
           year_state/batch_id=N/, day_state/batch_id=N/
                                 running aggregates: version N = version N-1
                                 plus batch N

Every output of batch N goes to a folder named by N and is overwritten when
Spark replays N after a failure; the replay sees the same offsets and the
same dedupe state, so it writes the same rows.  The running aggregates are
small (one row per year or day) and are kept as a full copy per version.
Readers take every batch folder (events, scored), reduce the upsert log by
key (``BatchLog`` folds it now and then), or take the latest state version.

Spark's stateful operators cannot run the batch scorer (it aggregates and
joins), hence ``foreachBatch``.  ``build_session`` keeps the id state in
RocksDB, on disk, as it grows with every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songmood.functions.text import clean_text, has_text
from songmood.functions.numeric import scaled_long
from songmood.operators import bursts
from songmood.operators.catalog import KEYS, with_keys
from songmood.operators.sentiment import SCORE_COLUMNS, RuleVocabulary, with_scores
from songmood.session import output_dir, source_tag
from songmood.sources.tables import SCHEMAS
from songmood.streaming.batch_log import BatchLog, committed_versions, table_stream

RELEASE_SCHEMA = SCHEMAS["release_events"]

YEAR_STATE = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("s", T.LongType()),
])
DAY_STATE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("s", T.LongType()),
    T.StructField("max_delay_us", T.LongType()),
])


#: Files in a micro-batch at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000
UPSERTS = ("title_key string, artist_key string, w struct<released_at:timestamp,event_id:long,title:string,artist:string,raw_lyrics:string>, "
           "versions long")


def merge_upserts(log: DataFrame) -> DataFrame:
    """The latest release of each song and how many there were."""
    return log.groupBy(*KEYS).agg(F.max("w").alias("w"), F.sum("versions").alias("versions"))


def utc_year(ts: Column, session_tz: str) -> Column:
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy")


def utc_day(ts: Column, session_tz: str) -> Column:
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


class ReleasePipeline:
    """The release stream's query and the readers of its outputs.

    ``out`` holds the outputs and the query checkpoint; keep one ``out``
    per source.
    """

    def __init__(self, spark: SparkSession, source: str, out: str, lexicon: DataFrame,
                 rules: RuleVocabulary, max_files_per_trigger: int = FILES_PER_BATCH):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.lexicon = lexicon
        self.rules = rules
        self.max_files_per_trigger = max_files_per_trigger
        self.tz = spark.conf.get("spark.sql.session.timeZone")
        self.upserts = BatchLog(spark, self.path("upserts"), UPSERTS, merge_upserts)

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    # -- the streaming query -------------------------------------------------

    def start(self, available_now: bool = True):
        events = table_stream(self.spark, self.source, RELEASE_SCHEMA, self.max_files_per_trigger).dropDuplicates(["event_id"])
        writer = (events.writeStream.foreachBatch(self._process_batch)
                  .option("checkpointLocation", self.path("checkpoint")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self) -> None:
        """Process everything available now, resuming from the checkpoint."""
        self.start(available_now=True).awaitTermination()

    def _process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._write(batch, "events", batch_id)
            songs = batch.filter(has_text(F.col("raw_lyrics"))).select(
                "event_id", "released_at", "arrived_at",
                utc_year(F.col("released_at"), self.tz).alias("year"),
                "title", "artist", clean_text(F.col("raw_lyrics")).alias("lyrics"))
            scored = with_scores(songs, self.lexicon, self.rules, "event_id", "lyrics").persist()
            try:
                self._write(scored.drop("arrived_at"), "scored", batch_id)
                self.upserts.write(self._upserts(batch), batch_id)
                self._advance_year_state(scored, batch_id)
                self._advance_day_state(scored, batch_id)
            finally:
                scored.unpersist()
        finally:
            batch.unpersist()

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def _previous(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        earlier = [v for v in committed_versions(self.spark, self.path(name)) if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={earlier[-1]}")

    @staticmethod
    def _upserts(batch: DataFrame) -> DataFrame:
        latest = F.max(F.struct("released_at", "event_id", "title", "artist", "raw_lyrics")).alias("w")
        return with_keys(batch).groupBy(*KEYS).agg(latest, F.count("*").alias("versions"))

    def _advance_year_state(self, scored: DataFrame, batch_id: int) -> None:
        c = scored.filter(F.col("sentiment_compound").isNotNull())
        delta = c.groupBy("year").agg(F.count("*").alias("n"),
                                      F.sum(scaled_long(F.col("sentiment_compound"), 4)).alias("s"))
        state = (self._previous("year_state", YEAR_STATE, batch_id).unionByName(delta)
                 .groupBy("year").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
        self._write(state, "year_state", batch_id)

    def _advance_day_state(self, scored: DataFrame, batch_id: int) -> None:
        c = scored.filter(F.col("sentiment_compound").isNotNull())
        delay = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("released_at"))
        delta = c.groupBy(utc_day(F.col("released_at"), self.tz).alias("day")).agg(
            F.count("*").alias("n"), F.sum(scaled_long(F.col("sentiment_compound"), 4)).alias("s"),
            F.max(delay).alias("max_delay_us"))
        state = (self._previous("day_state", DAY_STATE, batch_id).unionByName(delta)
                 .groupBy("day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                     F.max("max_delay_us").alias("max_delay_us")))
        self._write(state, "day_state", batch_id)

    # -- readers of the outputs ----------------------------------------------

    def _all_batches(self, name: str) -> DataFrame:
        versions = committed_versions(self.spark, self.path(name))
        paths = [f"{self.path(name)}/batch_id={v}" for v in versions]
        return self.spark.read.parquet(*paths) if paths else None

    def events(self) -> DataFrame:
        df = self._all_batches("events")
        return df if df is not None else self.spark.createDataFrame([], RELEASE_SCHEMA)

    def scored(self) -> DataFrame:
        df = self._all_batches("scored")
        if df is None:
            return self.spark.createDataFrame([], scored_schema())
        return df.select("event_id", "released_at", "year", "title", "artist", "lyrics", *SCORE_COLUMNS)

    def latest_releases(self) -> DataFrame:
        return self.upserts.read().select(*KEYS, "w.event_id", "w.released_at", "w.title", "w.artist", "w.raw_lyrics", "versions")

    def _latest_state(self, name: str, schema: T.StructType) -> DataFrame:
        versions = committed_versions(self.spark, self.path(name))
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={versions[-1]}")

    def year_sentiment(self) -> DataFrame:
        st = self._latest_state("year_state", YEAR_STATE)
        return st.select("year", F.col("n").alias("n_songs"),
                         (F.col("s") / F.col("n") / F.lit(1e4)).alias("avg_compound"))

    def daily_sentiment(self) -> DataFrame:
        st = self._latest_state("day_state", DAY_STATE)
        return st.select("day", F.col("n").alias("n_songs"),
                         (F.col("s") / F.col("n") / F.lit(1e4)).alias("avg_compound"),
                         (F.col("max_delay_us") / F.lit(3.6e9)).alias("max_delay_hours"))


def scored_schema() -> T.StructType:
    return T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("released_at", T.TimestampType()),
        T.StructField("year", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()), T.StructField("lyrics", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]])


def pipeline_for(spark: SparkSession, root: str) -> ReleasePipeline:
    """The release pipeline of a tables folder, run up to the data available now."""
    from songmood.plans.inputs import Inputs
    from songmood.sources.tables import table_path

    inp = Inputs(spark, root)
    source = table_path(root, "release_events")
    pipe = ReleasePipeline(spark, source, output_dir(spark, "release_stream", source_tag(source)),
                           inp.lexicon, inp.rules)
    pipe.run()
    return pipe


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct released songs with lyrics, cleaned and scored, from the stream."""
    return pipeline_for(spark, root).scored()


def dedupe_release_events(spark: SparkSession, root: str) -> DataFrame:
    """The distinct events of the stream, each once."""
    return pipeline_for(spark, root).events()


def upsert_latest_releases(spark: SparkSession, root: str) -> DataFrame:
    """One current row per released song key, the latest release winning."""
    return pipeline_for(spark, root).latest_releases()


def stream_sentiment_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Running mean compound of released songs per release year."""
    return pipeline_for(spark, root).year_sentiment()


def daily_release_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per release day: songs, mean compound and the worst arrival delay."""
    return pipeline_for(spark, root).daily_sentiment()


def release_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of releases of one artist within days of each other, late events included."""
    return bursts.release_bursts(pipeline_for(spark, root).events())
