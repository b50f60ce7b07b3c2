"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, struct, xxhash64

from pageloom.llm.frames import checkpoint_table
from pageloom.operators.skew import ROWS_PER_TASK


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column edge list with a representative node of its `component`.

    Each iteration draws a new pseudo-random ordering and maps every node to the minimum of itself and its
    neighbours. This shrinks any graph by a constant factor on average, so even a long chain converges quickly.
    Neighbours are only aggregated, never collected into a list, and each iteration is checkpointed. The number
    of partitions shrinks with the graph.
    """
    edges = checkpoint_table(edges.toDF("one", "other"), "links")
    label_history = []
    while num_partitions := math.ceil(edges.count() / ROWS_PER_TASK):
        edges = edges.coalesce(num_partitions)
        endpoints = edges.selectExpr(
            "explode(array(one, other)) AS node", "one", "other"
        )
        priorities = [
            struct(xxhash64(lit(len(label_history)), col), F.col(col).alias("node"))
            for col in ("one", "other")
        ]
        representatives = endpoints.groupBy("node").agg(
            F.min(least(*priorities))["node"].alias("component")
        )
        labels = checkpoint_table(representatives.coalesce(num_partitions), "leaders")
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "one", labels), "other", labels
        ).filter("one != other")
        canonical_edges = contracted.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = checkpoint_table(
            canonical_edges.distinct().coalesce(num_partitions), "links"
        )
        label_history.append(labels)
    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "component", components)
    return components.select("node", "component")


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component label, leaving unmatched nodes unchanged."""
    joined = df.join(
        labels.select(
            F.col("node").alias(node_col), F.col("component").alias("leader")
        ),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, coalesce("leader", node_col)).drop("leader")
