"""Tables that a stream's micro-batches write, each batch in a folder of its own.

A batch that Spark replays after a failure overwrites its folder, so no row is
lost or doubled.  Every ``FOLD_EVERY``-th batch also takes in all rows before
it, which keeps the number of folders that a reader merges small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLD_EVERY = 32


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids N of ``folder/batch_id=N`` folders whose write completed."""
    p, fs = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int, file_format: str = "parquet") -> DataFrame:
    """Files read as a stream with a declared schema, in file order.

    ``path`` is a folder of files or a single file."""
    reader = spark.readStream.schema(schema).format(file_format).option("maxFilesPerTrigger", str(files_per_batch))
    p, fs = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


class BatchLog:
    """A keyed table in batch folders; ``merge`` reduces rows of several batches
    to one row per key and gives the columns it was given."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.schema, self.merge, self.fold_every = spark, path, schema, merge, fold_every

    def _folded(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.fold_every == 0

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self._folded(batch_id):
            rows = self.merge(self.read(batch_id).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of now, or as it was before a batch."""
        found = [v for v in committed_versions(self.spark, self.path) if before is None or v < before]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        start = max((v for v in found if self._folded(v)), default=0)
        paths = [f"{self.path}/batch_id={v}" for v in found if v >= start]
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))
