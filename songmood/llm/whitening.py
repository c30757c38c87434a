"""Whitens embeddings: uncorrelated components of variance 1, largest first.

Centred vectors are numbered and dealt into the blocks of a distributed
matrix. Its product with its own transpose gives the scatter matrix, which has
one row and column per dimension and so is small enough to take apart locally;
a second product projects all vectors on the components.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPONENTS = 32
BLOCK_BYTES = 4 << 20
#: So many blocks are multiplied and added up in one task.
TASK_BLOCKS = 8
#: Variance below this share of the largest is rounding error.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """``rows`` are the usable input rows with the column ``whitened``, which has
    a value per component. ``sums`` are the sums of the ``n`` vectors by
    dimension, ``explained`` the components' shares of the variance, and
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity matrix."""

    rows: DataFrame
    n: int
    sums: list[float]
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, which must come from a written table, with ``index``: 0, 1, 2, ..."""
    placed = rows.withColumn("index", F.monotonically_increasing_id())
    part = F.shiftright("index", 33)
    # One row per partition.
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("index", F.col("index").bitwiseAND((1 << 33) - 1) + F.col("start")).drop("part", "start"))


def block_matrix(vectors: DataFrame, dimensions: int) -> BlockMatrix:
    """(index, vector) rows as a distributed matrix."""
    vectors = MLUtils.convertVectorColumnsFromML(vectors.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(max(1, BLOCK_BYTES // (8 * dimensions)), dimensions)


def covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """The mean product of every two columns. Blocks are added up in several
    tasks first, so that none gets them all."""
    parts = -(-n // (centred.rowsPerBlock * TASK_BLOCKS))
    turned = centred.transpose()
    product = turned._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(embeddings: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Project the vectors of a column on up to ``components`` directions of
    largest variance, scaled to variance 1.

    Rows without a usable vector are left out, and so are vectors of another
    length than most have (ties: the longest). Directions without variance give
    no component, so equal vectors, like no vectors, have none. Repeated rows count
    each time.
    """
    spark = embeddings.sparkSession
    sound = embeddings.select(F.struct("*").alias("row"), F.col(vector).alias("vector")).filter(usable(F.col("vector"))).checkpoint()
    most = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    names = [F.col("row")[c].alias(c) for c in embeddings.columns if c != "whitened"]
    if most is None:
        return Whitening(sound.select(*names, F.array().cast("array<double>").alias("whitened")), 0, [], [], 0.0)
    n, dimensions = most["count"], most["length"]
    rows = numbered(sound).filter(F.size("vector") == dimensions) if sound.count() == n else numbered(
        sound.filter(F.size("vector") == dimensions).checkpoint())
    whole = dict(sound.dtypes)["vector"] in ("array<int>", "array<bigint>")
    entry = (lambda i: F.col("vector")[i].cast("long" if whole else "double"))
    sums = list(rows.agg(*(F.sum(entry(i)) for i in range(dimensions))).first())
    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = block_matrix(rows.select("index", F.zip_with("vector", mean, lambda x, m: x.cast("double") - m).alias("vector")), dimensions)

    variance, directions = np.linalg.eigh(covariance(centred, n))
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > NO_VARIANCE * max(variance.max(), 0)]
    if not len(order):
        return Whitening(rows.select(*names, F.array().cast("array<double>").alias("whitened")), n, sums, [], 0.0)
    scaled = directions[:, order] / np.sqrt(variance[order])
    weights = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*scaled.shape, scaled.ravel("F")))], 1)
    projected = centred.multiply(BlockMatrix(weights, dimensions, len(order)))
    error = np.abs(covariance(projected, n) - np.eye(len(order))).max()
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = found.select("index", vector_to_array("vector").alias("whitened"))
    return Whitening(rows.join(whitened, "index").select(*names, "whitened"), n, sums,
                     (variance[order] / variance.sum()).tolist(), float(error))
