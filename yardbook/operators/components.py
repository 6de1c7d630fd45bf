"""Connected components of many separate graphs, any of which may be too large for one task."""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize, max_group_rows


def connected_components(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Find connected components of undirected ``left``-``right`` edges, grouped by ``keys``.

    Returns ``keys``, ``node`` and ``component``, a representative node of the same component.

    While any graph is too large, each node is contracted into its lowest-ranked neighbor under a
    random ordering. This shrinks even long chains geometrically (Boegeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020). Once the graphs fit, each is resolved
    with union-find in a single task.
    """
    max_edges = max_group_rows(edges.sparkSession)
    sorted_endpoints = [
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ]
    contractions = []
    for seed in count():
        non_loop_edges = edges.filter(F.col("left") != F.col("right"))
        edges = materialize(non_loop_edges.select(*keys, *sorted_endpoints).distinct())
        if edges.groupBy(*keys).count().filter(F.col("count") > max_edges).isEmpty():
            break
        contractions.append(materialize(_select_min_neighbors(edges, keys, seed)))
        edges = _relabel(
            _relabel(edges, "left", contractions[-1], keys),
            "right",
            contractions[-1],
            keys,
        )
    renamed_edges = edges.withColumnsRenamed({"left": "node", "right": "component"})
    labels = renamed_edges.groupBy(*keys).applyInArrow(
        _union_find, renamed_edges.schema
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels, keys))
    return labels


def _select_min_neighbors(edges: DataFrame, keys: list[str], seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), side), F.col(side).alias("to"))
        for side in ("left", "right")
    ]
    incident_edges = edges.withColumn("node", F.explode(F.array("left", "right")))
    return incident_edges.groupBy(*keys, "node").agg(
        F.min(F.least(*ranked_endpoints))["to"].alias("component")
    )


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, keys: list[str]
) -> DataFrame:
    lookup = labels.select(
        *keys, F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = join_summary(df, lookup, [*keys, node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["component"].to_pylist()):
        min_root, max_root = sorted(map(find_root, endpoints))
        parent[max_root] = min_root
    nodes = list(parent)
    node_type = edges["node"].type
    return (
        edges.drop_columns(["node", "component"])
        .take([0] * len(nodes))
        .append_column("node", pa.array(nodes, node_type))
        .append_column("component", pa.array(map(find_root, nodes), node_type))
    )
