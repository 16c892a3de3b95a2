"""Exact connected components of a similarity graph, without enumerating all pairs in a candidate bucket.

Two nodes can be linked only if they share a bucket. The first pass compares each node with one central node of its
buckets, which merges a near-duplicate cluster of any size with linear work. A bucket whose nodes then belong to a
single component is resolved. In the remaining buckets, nodes outside the largest component are compared with all
members, so no link between components is missed.

Comparisons run in tiles bounded by row count and byte size. Each task prunes most pairs by the Hamming distance of
their sketches, verifies the rest in order of increasing distance, and emits only links that merge two components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from stewardlake.llm.arrays import RaggedArray
from stewardlake.llm.components import connected_components
from stewardlake.llm.runtime import Columns, map_batches, save, align_batches_to_groups
from stewardlake.operators.salting import HotKeys, hot_keys, salted_join
from stewardlake.operators.sizing import get_shuffle_task_count

# Approximate limits on the node count and content bytes along each side of a tile.
TILE_SIDE = 512
TILE_SIDE_BYTES = 8 << 20
# Buckets that each contain at least this fraction of the same component are merged into one search.
MERGE_FRACTION = 1 / 64

_WORDS_PER_COMPARISON = 1 << 19

LinkPredicate = Callable[[np.ndarray, np.ndarray], bool]


def with_components(
    df: DataFrame, postings: DataFrame, profiles: DataFrame, is_link: LinkPredicate
) -> DataFrame:
    """Replace each row's `node` with `component_id`, the smallest node in its connected component.

    Args:
        df: Documents with an `id` and a `node`, which is the smallest id among the document's exact duplicates.
        postings: Materialized rows (bucket, node, n_bytes, remoteness), where `n_bytes` is the node's content size.
            The integer `remoteness` is low for a node that is likely to link to the other nodes in its buckets; it
            affects performance only.
        profiles: Materialized rows (node, content, sketch, slack). A sketch's length in 64-bit words is a power of two.
            The Hamming distance between the sketches of linked nodes must not exceed the sum of their slacks, after
            the longer sketch is XOR-folded to the length of the shorter.
        is_link: Exact predicate on the content bytes of two nodes.
    """
    df = save(df)
    # An id that appears with several different contents links their nodes.
    multi_node_ids = save(
        df.groupBy("id")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b < last")
    )
    hot = hot_keys(postings, "bucket")
    links = _compare_candidates(_build_star_searches(postings, hot), profiles, is_link)
    if not multi_node_ids.isEmpty():
        links = links.union(
            save(salted_join(df, multi_node_ids, "id").select("node", "b").distinct())
        )
    components = connected_components(links)
    if not (
        residual_searches := _build_residual_searches(postings, components, hot)
    ).isEmpty():
        components = connected_components(
            links.union(_compare_candidates(residual_searches, profiles, is_link))
        )
    joined = salted_join(df, components, "node", "left", row_id="id")
    return joined.withColumn("component_id", coalesce("component", "node")).drop(
        "node", "component"
    )


def _build_star_searches(postings: DataFrame, hot: HotKeys) -> DataFrame:
    """Build searches that compare each node with the most central other node in its buckets."""
    tie_break = shiftrightunsigned(xxhash64("node"), 32)
    ranked = postings.withColumn(
        "rank", shiftleft(col("remoteness").cast("bigint"), 32) + tie_break
    )
    centres = ranked.groupBy("bucket").agg(
        min_by("node", "rank").alias("centre"), F.min("rank").alias("rank")
    )
    candidates = salted_join(
        postings, centres, "bucket", hot=hot, row_id="node"
    ).filter("node != centre")
    assignments = candidates.groupBy("node").agg(
        min_by("centre", "rank").alias("search"), F.max("n_bytes").alias("n_bytes")
    )
    roles = (
        "stack(2, node, n_bytes, true, search, 0L, false) AS (member, size, is_probe)"
    )
    members = assignments.selectExpr("search", roles).selectExpr(
        "search",
        "member AS node",
        "member AS component",
        "size AS n_bytes",
        "is_probe",
        "NOT is_probe AS is_target",
    )
    return save(members.distinct())


def _build_residual_searches(
    postings: DataFrame, components: DataFrame, hot: HotKeys
) -> DataFrame:
    """Build searches that compare nodes outside a bucket's largest component with all members of the bucket.

    Similar nodes share many buckets. To avoid shuffling and comparing them repeatedly, buckets that contain a large
    fraction of the same component are merged into one search. The remaining buckets are merged if they have the same
    maximum node in their largest component.
    """
    labelled = postings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    bucket_components = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.max("node").alias("last")
    )
    largest = F.max(struct("size", "last", col("component").alias("largest")))
    unresolved = (
        bucket_components.groupBy("bucket")
        .agg(count("*").alias("parts"), largest.alias("part"))
        .filter("parts > 1")
    )
    component_sizes = components.groupBy(col("component").alias("largest")).agg(
        count("*").alias("whole")
    )
    search_id = when(
        col("size") >= MERGE_FRACTION * col("whole"), col("largest")
    ).otherwise(col("last"))
    searches = unresolved.select("bucket", "part.*").join(
        component_sizes, "largest", "left"
    )
    searches = save(searches.select("bucket", "largest", search_id.alias("search")))
    members = salted_join(
        labelled, searches, "bucket", hot=hot, row_id="node"
    ).selectExpr(
        "search",
        "node",
        "component",
        "n_bytes",
        "component != largest AS is_probe",
        "true AS is_target",
    )
    return save(members.distinct())


def _compare_candidates(
    members: DataFrame, profiles: DataFrame, is_link: LinkPredicate
) -> DataFrame:
    """Return links (a, b) with the same connectivity as the full set of probe-target links in each search."""

    def count_blocks(role: str) -> Column:
        side_fraction = greatest(lit(1 / TILE_SIDE), col("n_bytes") / TILE_SIDE_BYTES)
        return ceil(F.sum(when(col(role), least(lit(1.0), side_fraction)))).cast("int")

    def assign_tiles(
        role: str,
        count_col: str,
        tile_coords: Callable[[Column], tuple[Column, Column]],
    ) -> Column:
        def assign_tile(_: Column, index: Column) -> Column:
            return struct(
                xxhash64("search", *tile_coords(index)).alias("tile"),
                lit(role == "is_probe").alias("probes"),
            )

        return transform(
            array_repeat(lit(0), when(col(role), col(count_col)).otherwise(0)),
            assign_tile,
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in align_batches_to_groups(batches, "tile"):
            yield np.array(
                list(_find_links_in_tiles(batch, offsets, is_link)), np.int64
            ).reshape(-1, 2).T

    grids = members.groupBy("search").agg(
        count_blocks("is_probe").alias("rows"),
        count_blocks("is_target").alias("columns"),
    )
    row = pmod(F.hash("node"), "rows")
    column = pmod(F.hash("node"), "columns")
    probe_tiles = assign_tiles("is_probe", "columns", lambda index: (row, index))
    target_tiles = assign_tiles("is_target", "rows", lambda index: (index, column))
    member_profiles = salted_join(members, grids, "search", row_id="node").join(
        profiles, "node"
    )
    tiles = member_profiles.select(
        "component", *profiles.columns, inline(concat(probe_tiles, target_tiles))
    )
    tiles = tiles.repartition(
        get_shuffle_task_count(members.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return save(map_batches(tiles, "a bigint, b bigint", compare_tiles))


def _find_links_in_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, is_link: LinkPredicate
) -> Iterator[tuple[int, int]]:
    node, slack, is_probe = (
        np.asarray(batch[name]) for name in ("node", "slack", "probes")
    )
    component = np.array(batch["component"])
    contents = list(RaggedArray.from_binary(batch["content"]).rows())
    sketches = list(RaggedArray.from_binary(batch["sketch"], np.uint64).rows())
    for start, end in pairwise(offsets.tolist()):
        width = min(map(len, sketches[start:end]))
        folded = np.stack(
            [
                np.bitwise_xor.reduce(sketch.reshape(-1, width))
                for sketch in sketches[start:end]
            ]
        )
        all_probes, targets = start + np.flatnonzero(
            is_probe[start:end]
        ), start + np.flatnonzero(~is_probe[start:end])
        chunk_size, tile_components = (
            max(1, _WORDS_PER_COMPARISON // folded.size),
            component[start:end],
        )
        for probes in (
            all_probes[i : i + chunk_size]
            for i in range(0, len(all_probes), chunk_size)
        ):
            distance = np.bitwise_count(
                folded[probes - start, None] ^ folded[targets - start]
            ).sum(2, np.int64)
            is_candidate = (distance <= slack[probes, None] + slack[targets]) & (
                component[probes, None] != component[targets]
            )
            rows, columns = np.nonzero(is_candidate)
            distance_order = np.argsort(distance[rows, columns])
            for a, b in zip(
                probes[rows[distance_order]].tolist(),
                targets[columns[distance_order]].tolist(),
            ):
                if component[a] != component[b] and is_link(contents[a], contents[b]):
                    tile_components[tile_components == component[a]] = component[b]
                    yield node[a], node[b]
