"""Connected components by graph contraction.

At each step, every node picks the lowest-hash node among itself and its neighbours as its leader, and edges are
remapped to those leaders. The hash is reseeded each time, so even a long chain shrinks by a constant factor per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stewardlake.llm.runtime import Columns, map_batches, save
from stewardlake.operators.salting import salted_join

# Stop contracting at this many edges (16 MB), where a single task is faster than further shuffles.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) rows for materialised bigint edges (a, b). A component's id is its smallest node."""
    return _compute_components(edges, max_links_per_task, step=0)


def _compute_components(
    edges: DataFrame, max_links_per_task: int, step: int
) -> DataFrame:
    if edges.count() <= max_links_per_task:
        return save(
            map_batches(
                edges.select("a", "b").coalesce(1),
                "node bigint, component bigint",
                _finish,
            )
        )

    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(lit(step), node_col).alias("rank"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("leader"),
    )
    leaders = save(
        endpoints.groupBy("node").agg(
            min_by("leader.node", "leader.rank").alias("leader")
        )
    )
    for join_key in ("a", "b"):
        edges = (
            salted_join(edges, leaders.toDF(join_key, "leader"), join_key)
            .drop(join_key)
            .withColumnRenamed("leader", join_key)
        )
    leader_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    leader_components = _compute_components(
        save(leader_edges.distinct()), max_links_per_task, step + 1
    )

    joined = salted_join(
        leaders, leader_components.toDF("leader", "root"), "leader", "left"
    )
    node_roots = save(joined.select("node", coalesce("root", "leader").alias("root")))
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return save(
        salted_join(node_roots, component_ids, "root").select("node", "component")
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield nodes, nodes[parent]
