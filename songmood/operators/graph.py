"""Connected components of the artist collaboration graph.

Credits such as ``A featuring B & C`` link their names.  Components are
found by iterative min-label propagation with pointer jumping: each round
every node takes the least label among itself and its neighbours, then the
label of its label.  Labels converge to the least node key of the component
in O(log n) rounds for typical graphs.  Each round's labels are written with
a reliable ``checkpoint()`` so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songmood.functions.text import match_key

CREDIT_SEPARATORS = r" featuring | & "


def credit_names(credits: DataFrame, artist: str = "artist") -> DataFrame:
    """(credit_id, n, name_key): the artist keys of each distinct credit, in
    order; empty keys dropped.  The credit text itself is the id, so equal
    credits are split once."""
    names = credits.select(F.col(artist).alias("credit_id")).distinct().select(
        "credit_id", F.posexplode(F.split(F.col("credit_id"), CREDIT_SEPARATORS)).alias("n", "name"),
    )
    return names.select("credit_id", "n", match_key(F.col("name")).alias("name_key")).filter(F.col("name_key") != "")


def collaboration_edges(names: DataFrame) -> DataFrame:
    """Undirected edges (src, dst), both directions: every name of a credit is
    linked to the credit's first name, which connects the credit's names with
    one edge per name instead of one per pair."""
    first = names.groupBy("credit_id").agg(F.min_by("name_key", "n").alias("head"))
    pairs = names.join(first, "credit_id").filter(F.col("name_key") != F.col("head"))
    one = pairs.select(F.col("head").alias("src"), F.col("name_key").alias("dst"))
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the least node of each node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` in
    both directions.  Labels only ever decrease, so the rounds end when none
    changes.
    """
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        from_neighbours = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                           .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        step = (labels.join(from_neighbours, "node", "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Pointer jumping: adopt the label of the current label.
        jumped = (step.join(step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def artist_collaboration_components(catalog: DataFrame) -> DataFrame:
    """(artist_key, component, component_size) over the catalog's artist credits."""
    names = credit_names(catalog.select("artist").filter(F.col("artist").isNotNull()))
    nodes = names.select(F.col("name_key").alias("node")).distinct()
    comp = connected_components(nodes, collaboration_edges(names))
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("artist_key"), "component", "component_size")
