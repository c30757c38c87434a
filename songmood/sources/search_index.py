"""Search-index sink: documents with stable ids, plus bulk NDJSON files.

With the Elasticsearch Spark connector on the classpath, documents are
written with ``es.mapping.id`` so that a rerun replaces documents with the
same id instead of adding copies.  The bulk files are always written: each
line pair is an ``index`` action with ``_id`` and the document, which a bulk
loader applies with the same replace-by-id semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ES_FORMAT = "org.elasticsearch.spark.sql"

# Session settings of the live index.  Without a node, documents go to files only.
INDEX_CONF, NODE_CONF, PORT_CONF = "songmood.index.name", "songmood.index.node", "songmood.index.port"


def index_name(spark: SparkSession, default: str = "my_index") -> str:
    return spark.conf.get(INDEX_CONF, default)


def index_options(spark: SparkSession) -> dict[str, str] | None:
    """Connector options from the session's settings, or None without a node."""
    node = spark.conf.get(NODE_CONF, None)
    return {"es.nodes": node, "es.port": spark.conf.get(PORT_CONF, "9200")} if node else None


def connector_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.elasticsearch.spark.sql.DefaultSource")
        return True
    except Exception:
        return False


def bulk_lines(docs: DataFrame, id_col: str, index: str) -> DataFrame:
    """One text row per document: the bulk action line and the document line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    doc = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    return docs.select(F.concat_ws("\n", action, doc).alias("value"))


def write_search_index(
    docs: DataFrame,
    id_col: str,
    index: str,
    bulk_path: str,
    es_options: dict[str, str] | None = None,
) -> None:
    """Write ``docs`` as search documents keyed by ``id_col``.

    ``bulk_path`` receives the NDJSON bulk files (replacing earlier files
    there).  When ``es_options`` (``es.nodes``, ``es.port`` ...) are given, the
    documents also go to the live index, upserted by id; that needs the
    connector.
    """
    if es_options is not None:
        if not connector_available(docs.sparkSession):
            raise RuntimeError("writing to a live index needs the Elasticsearch Spark connector")
        (docs.write.format(ES_FORMAT).options(**es_options)
         .option("es.resource", index).option("es.mapping.id", id_col)
         .option("es.write.operation", "index").mode("append").save())
    bulk_lines(docs, id_col, index).write.mode("overwrite").text(bulk_path)


def read_bulk_documents(spark: SparkSession, bulk_path: str, schema: T.StructType, id_col: str) -> DataFrame:
    """The documents of bulk files, one per id (a later action for an id replaces an earlier one)."""
    lines = spark.read.text(bulk_path)
    docs = lines.filter(~F.col("value").startswith('{"index"')).select(
        F.from_json("value", schema).alias("d")).select("d.*")
    return docs.dropDuplicates([id_col])
