"""A Parquet table that takes in changed rows in place.

Rows lie in hash buckets of their key, one folder each, and a merge rewrites
only the buckets that it changes: 50 new songs in a history of millions touch
50 folders at most.  Spark writes a bucket's new files beside the old ones and
swaps them when the whole merge has succeeded, so a lost executor costs
nothing but time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000
LEAST_BUCKETS = 16


class MergedTable:
    """The table at ``path``, found again by later sessions. ``schema`` is a DDL
    string and names ``key``, a column. Rows with equal keys are replaced together."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def _folders(self, path: str, name: str) -> list[int]:
        """The numbers N of the folders ``name=N``."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [int(n.split("=")[1]) for n in names if n.startswith(f"{name}=")]

    def _stored(self) -> DataFrame | None:
        """The rows with their bucket, or None before the first merge."""
        if not self._folders(self.path, "buckets"):
            return None
        return self.spark.read.schema(f"{self.schema}, buckets int, bucket int").parquet(self.path)

    def read(self) -> DataFrame:
        """The table as of now. Later merges can take away the files that this
        DataFrame would read, so read again after each."""
        stored = self._stored()
        return self.spark.createDataFrame([], self.schema) if stored is None else stored.drop("buckets", "bucket")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The stored rows that have the keys of ``keys``, from their buckets alone."""
        stored = self._stored()
        if stored is None:
            return self.read()
        touched = keys.select(self._bucket(self._folders(self.path, "buckets")[0]).alias("b")).distinct().collect()
        return stored.filter(F.col("bucket").isin([r.b for r in touched])).join(keys.select(self.key), self.key, "left_semi").drop("buckets", "bucket")

    def merge(self, rows: DataFrame) -> int:
        """Replace the rows that have the keys of ``rows`` and add the others;
        returns how many rows were taken in. The first merge sets the number of
        buckets by its size."""
        # Written first: rows may come from a query over this table.
        rows = rows.select(self.read().columns).checkpoint()
        n = rows.count()
        if not n:
            return 0
        buckets = next(iter(self._folders(self.path, "buckets")), max(LEAST_BUCKETS, -(-n // ROWS_PER_BUCKET)))
        merged = rows.withColumns({"buckets": F.lit(buckets), "bucket": self._bucket(buckets)})
        stored = self._stored()
        if stored is not None:
            touched = [r.bucket for r in merged.select("bucket").distinct().collect()]
            others = stored.filter(F.col("bucket").isin(touched)).join(rows.select(self.key), self.key, "left_anti")
            merged = merged.unionByName(others)
        (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("buckets", "bucket").parquet(self.path))
        return n
