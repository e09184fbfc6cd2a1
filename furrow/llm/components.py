"""Connected components by rounds of local contraction (Łącki et al., 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from furrow.llm.batches import splitmix64_mix
from furrow.session import materialise


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label every `node` with its `component`, identified by a representative node.

    `edges` is a materialised edge list with columns `one` and `other`. In each round, tasks of
    bounded size contract their local components, and the edges between contracted nodes carry over
    to the next round. The edge count falls geometrically, even on long paths.
    """
    num_edges, labels, seed = edges.count(), None, 0
    while labels is None or num_edges:
        num_tasks = max(1, -(-num_edges // edges_per_task))
        seed = seed + 1
        merged = materialise(_merge_local_components(edges, num_tasks, seed))
        labels = (
            merged
            if labels is None
            else materialise(relabel_with_components(labels, "component", merged))
        )
        if num_tasks == 1:
            break
        contracted = relabel_with_components(
            relabel_with_components(edges, "one", merged), "other", merged
        ).where("one != other")
        low = least("one", "other")
        high = greatest("one", "other")
        edges = materialise(
            contracted.select(low.alias("one"), high.alias("other")).distinct()
        )
        num_edges = edges.count()
    return labels


def relabel_with_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace the node ids in `column` with component ids. Isolated nodes keep their own id."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("merged_into")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )


def _merge_local_components(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Label each node with the first node, in a random order, of its task-local components."""

    def label_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["one"].to_numpy(), partition["other"].to_numpy()]
        )
        order = splitmix64_mix(
            splitmix64_mix(endpoints.view(np.uint64)) + np.uint64(seed)
        ).view(np.int64)
        order, first_idx, node_idx = np.unique(
            order, return_index=True, return_inverse=True
        )
        roots = _find_roots(*node_idx.reshape(2, -1), len(order))
        nodes = endpoints[first_idx]
        return pa.table(
            {"node": nodes, "component": nodes[roots], "order": order[roots]}
        )

    # Hash-partition edges on both endpoints so that high-degree nodes do not cause skew.
    partitioned = edges.select(
        "one",
        "other",
        pmod(xxhash64("one", "other", lit(seed)), lit(num_tasks)).alias("task"),
    )
    merged = partitioned.groupBy("task").applyInArrow(
        label_partition, "node long, component long, order long"
    )
    if num_tasks == 1:
        return merged.drop("order")
    return merged.groupBy("node").agg(min_by("component", "order").alias("component"))


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
