"""Session settings and the shared output folder of the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from songmood import __version__

OUTPUT_DIR_CONF = "songmood.output.dir"


def build_session(app: str = "songmood", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are planned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; timestamps are UTC; the
    state of streams lies on disk, in RocksDB.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent on a local session, a fresh folder is made
    and registered; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        conf = tempfile.mkdtemp(prefix="songmood-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for job outputs: ``songmood.output.dir`` if set, else a
    ``songmood`` folder beside the shared checkpoint folder's contents."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        # Spark checkpoints below the configured folder in one of its own for
        # each session; outputs lie beside it, where the next session finds them.
        # Versioned, so that outputs and stream checkpoints written by another
        # version of the library are never resumed.
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        root = shared.rstrip("/") + f"/songmood-{__version__}"
    return "/".join([root.rstrip("/"), *parts])


def source_tag(path: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
