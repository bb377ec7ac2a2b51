"""Connected components by iterative graph contraction."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.operators.joins import lookup_join, salted_join
from sagwatch.sources.scratch import checkpoint

# Target number of edges that each task contracts in memory before any shuffle.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an edge ``(node, other)``.

    In each iteration, every task merges the nodes connected within its partition under one root. When a node
    gets different roots in different partitions, those roots are linked to form the next iteration's edges.
    A partition holds the whole neighbourhood of its nodes, so even a long chain shrinks by a constant factor
    per iteration, and the number of iterations is logarithmic in the size of the largest component.
    """
    label_history = []
    while not label_history or not edges.isEmpty():
        local_roots = _find_local_roots(_partition_by_node(edges))
        # A node has at most one root per partition, which bounds the collected set.
        roots = checkpoint(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("other")).alias("roots")
            )
        )
        label_history.append(roots.selectExpr("node", "roots[0] AS component"))
        edges = roots.selectExpr(
            "roots[0] AS node", "explode(slice(roots, 2, size(roots))) AS other"
        )

    components = label_history.pop()
    for labels in reversed(label_history):
        joined = salted_join(
            labels,
            components.toDF("component", "later"),
            ["component"],
            "left",
            spread_by="node",
        )
        components = checkpoint(
            joined.selectExpr("node", "coalesce(later, component) AS component")
        )
    return components


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each partition of the materialised ``edges`` into star graphs.

    The components are unchanged but take fewer iterations to find.
    """
    return _find_local_roots(
        edges.select("node", "other").coalesce(edges.count() // EDGES_PER_TASK + 1)
    )


def with_component_totals(
    df: DataFrame, edges: DataFrame, aggregates: Sequence[Column], spread_by: str
) -> DataFrame:
    """Compute ``aggregates`` per connected component of ``node`` and join them back to each row."""
    labelled = lookup_join(df, connected_components(edges), ["node"], "left", spread_by)
    labelled = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "node")).drop("node")
    )
    component_totals = checkpoint(labelled.groupBy("component").agg(*aggregates))
    return lookup_join(
        labelled, component_totals, ["component"], "inner", spread_by
    ).drop("component")


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Within each partition, emit an edge from every node to its root: the connected node with the lowest hash."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        codes, nodes = pd.factorize(np.concatenate(edge_arrays).ravel())
        hash_order = np.argsort(pd.util.hash_array(nodes))
        endpoints = np.argsort(hash_order)[codes].reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "other": nodes[hash_order[parent]]}
        )

    return edges.mapInPandas(union_find, edges.schema)


def _partition_by_node(edges: DataFrame) -> DataFrame:
    symmetric_edges_sql = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    # Rebalancing co-locates a node's edges, unless a high-degree node skews the partition enough to split it.
    return (
        edges.filter("node != other")
        .selectExpr(symmetric_edges_sql)
        .distinct()
        .hint("rebalance", "node")
    )
