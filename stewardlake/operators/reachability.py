"""Breadth-first search over many graphs at once, with no depth limit.

Large graphs advance one level at a time by joining the frontier to the edges. That costs one job per level, so a graph
whose edges fit the broadcast threshold is fully traversed in a single task instead. Edges into visited nodes are pruned
as the search proceeds, so the long tails of large graphs, such as chains of 'next page' links, also finish in one task.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema

from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import broadcast_if_small, get_broadcast_threshold
from stewardlake.schemas import INT, TEXT, struct
from stewardlake.session import materialize, scratch_folder
from stewardlake.sources.formats import PARQUET

LEVELS_BETWEEN_PRUNING = 4

_REACHED_SCHEMA = struct(graph=TEXT, node=TEXT, depth=INT)
_REACHED_ARROW_SCHEMA = to_arrow_schema(_REACHED_SCHEMA)


def shortest_depths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (graph, node, depth) for each node reachable from `seeds` (graph, node) via `edges` (graph, source, node).

    Both inputs are read more than once, so materialize them first if they are expensive to compute.
    """
    reached = _ReachedNodes(edges.sparkSession)
    seed_nodes = frontier = (
        seeds.select("graph", "node").distinct().withColumn("depth", lit(0))
    )
    while not (large_graphs := materialize(_large_graphs(edges))).isEmpty():
        reached.add(
            _traverse_each_graph(
                _exclude_graphs(frontier, large_graphs),
                _exclude_graphs(edges, large_graphs),
            )
        )
        frontier, edges = _expand_frontier(
            materialize(_filter_to_graphs(frontier, large_graphs)),
            _filter_to_graphs(edges, large_graphs),
            reached,
        )
    return reached.together_with(
        seed_nodes.union(_traverse_each_graph(frontier, edges))
    )


class _ReachedNodes:
    """Writes each step's nodes to the shared folder to truncate the lineage, and reads them all back in one scan."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def add(self, nodes: DataFrame) -> DataFrame:
        """Write `nodes` and return a DataFrame backed by the written files."""
        self.paths.append(scratch_folder(self.spark, "reached"))
        PARQUET.write(nodes, self.paths[-1])
        return PARQUET.read(self.spark, self.paths[-1:], _REACHED_SCHEMA)

    def together_with(self, nodes: DataFrame) -> DataFrame:
        """Return the union of `nodes` and all previously added nodes."""
        return (
            nodes.union(PARQUET.read(self.spark, self.paths, _REACHED_SCHEMA))
            if self.paths
            else nodes
        )


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, reached: _ReachedNodes
) -> tuple[DataFrame, DataFrame]:
    """Advance several levels using joins. Return the new frontier and the edges that can still reach a new node."""
    visited = frontier
    for _ in range(LEVELS_BETWEEN_PRUNING):
        outgoing_edges = edges.join(
            frontier.withColumnRenamed("node", "source"), ["graph", "source"]
        )
        # Deduplicate first so that a node with a high in-degree contributes only one row to the join.
        next_level = outgoing_edges.selectExpr(
            "graph", "node", "depth + 1 AS depth"
        ).distinct()
        frontier = reached.add(next_level.join(visited, ["graph", "node"], "left_anti"))
        visited = visited.union(frontier)
    active_graphs = materialize(frontier.select("graph").distinct())
    # Prune edges into visited nodes so that later levels need not be checked against those nodes.
    return frontier, materialize(
        edges_to_unvisited_nodes(_filter_to_graphs(edges, active_graphs), visited)
    )


def edges_to_unvisited_nodes(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the edges whose target is unvisited. The join is salted for high in-degree nodes, such as menu entries."""
    remaining_edges = salted_join(
        edges, visited, "node", "left_anti", row_id="source", also_on=["graph"]
    )
    return remaining_edges.select(edges.columns)


def _large_graphs(edges: DataFrame) -> DataFrame:
    """Return the graphs whose edges exceed the broadcast threshold and are too large for a single task."""
    sizes = edges.groupBy("graph").agg(
        F.sum(octet_length("source") + octet_length("node")).alias("bytes")
    )
    return sizes.where(
        col("bytes") > get_broadcast_threshold(edges.sparkSession)
    ).select("graph")


def _filter_to_graphs(df: DataFrame, graphs: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(graphs), "graph", "left_semi")


def _exclude_graphs(df: DataFrame, graphs: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(graphs), "graph", "left_anti")


def _traverse_each_graph(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Run an in-memory BFS per graph and return the nodes reached, excluding the frontier itself."""

    def run_bfs(start_nodes: pa.Table, graph_edges: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for source, node in zip(
            graph_edges["source"].to_pylist(), graph_edges["node"].to_pylist()
        ):
            adjacency[source].append(node)
        queue = deque(start_nodes.to_pylist())
        visited = {row["node"] for row in queue}
        reached = []
        while queue:
            row = queue.popleft()
            for node in adjacency[row["node"]]:
                if node not in visited:
                    visited.add(node)
                    reached.append({**row, "node": node, "depth": row["depth"] + 1})
                    queue.append(reached[-1])
        return pa.Table.from_pylist(reached, _REACHED_ARROW_SCHEMA)

    return (
        frontier.groupBy("graph")
        .cogroup(edges.groupBy("graph"))
        .applyInArrow(run_bfs, _REACHED_SCHEMA)
    )
