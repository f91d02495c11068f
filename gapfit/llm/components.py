"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.sources.workspace import Store

# The graph is contracted until it has at most this many edges, then solved in a single task.
MAX_EDGES_PER_TASK = 500_000


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def connected_components(
    edges: DataFrame,
    store: Store,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Label each node in `edges` with a ``component``, the id of a representative node.

    `edges` has two long columns, ``id`` and ``other``. Nodes with only self-loops are excluded.
    While the graph is too large for one task, each node is assigned to its lowest-hash neighbor
    and each group is contracted to one node (Łącki, Mirrokni and Włodarczyk, 2018). This takes a
    logarithmic number of iterations even on long chains, and high-degree nodes are aggregated
    map-side.
    """
    edges = store(edges.where("id != other").select("id", "other").distinct())
    if edges.count() <= max_edges_per_task:
        return edges.coalesce(1).mapInArrow(
            _resolve_partition_components, "id long, component long"
        )

    endpoints = edges.selectExpr(
        "explode(array(id, other)) AS node", "array(id, other) AS pair"
    )
    neighbors = endpoints.selectExpr("node AS id", "explode(pair) AS neighbour")
    min_hash_neighbor = F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed)))
    leaders = store(neighbors.groupBy("id").agg(min_hash_neighbor.alias("leader")))
    contracted_edges = (
        edges.join(leaders, "id")
        .join(leaders.toDF("other", "other_leader"), "other")
        .selectExpr(
            "least(leader, other_leader) AS id",
            "greatest(leader, other_leader) AS other",
        )
    )
    components = connected_components(
        contracted_edges, store, max_edges_per_task, seed + 1
    )
    return leaders.join(
        components.toDF("leader", "component"), "leader", "left"
    ).selectExpr("id", "coalesce(component, leader) AS component")


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["id"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edges:
        ids, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = local_connected_components(len(ids), *node_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component": ids[roots]})


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Set each node's ``first`` to its component's minimum. `nodes` has one row per ``id``."""
    labeled_nodes = store(
        nodes.select("id", "first").join(connected_components(edges, store), "id")
    )
    component_mins = store(
        labeled_nodes.groupBy("component").agg(F.min("first").alias("least"))
    )
    return (
        nodes.join(
            labeled_nodes.join(component_mins, "component").select("id", "least"),
            "id",
            "left",
        )
        .withColumn("first", F.coalesce("least", "first"))
        .drop("least")
    )
