"""Jobs over the artist collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songmood.operators.graph import artist_collaboration_components as components
from songmood.plans.inputs import Inputs
from songmood.session import checkpoint_dir


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected collaboration clusters of the catalog's artist credits."""
    checkpoint_dir(spark)
    return components(Inputs(spark, root).table("lyrics_catalog"))
