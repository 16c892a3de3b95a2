"""Exact k-nearest-neighbour search by cosine similarity.

Vector pairs are never materialized as rows. Each task holds a bounded block of probes (query vectors), multiplies it
with one batch of points at a time and emits only each probe's top k, which Spark then merges. There are three
strategies:

* If the valid probes fit the session's broadcast threshold, they are broadcast and the points are scored map-side.
* Otherwise the points of the largest groups are written to storage once, and every probe block reads them from there.
  Shuffle and write volume for such a group scales with its row count, not its pair count.
* For the remaining groups, both sides are hashed into blocks and each pair of blocks is cogrouped in a shuffle.

Repeated searches, such as streaming micro-batches, can share one stored copy of the points through `StoredPoints`.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from functools import reduce
from itertools import chain, groupby
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardlake.functions.vectors import (
    DIMENSIONS,
    is_valid_embedding,
    lengths,
    normalize_rows,
    filter_valid_vectors,
)
from stewardlake.operators.sizing import (
    limit_arrow_batch_size,
    broadcast_if_small,
    get_broadcast_threshold,
    repartition_by_size,
    get_shuffle_task_count,
)
from stewardlake.schemas import BYTES, DOUBLE, INT, TEXT, extend_schema, struct, without
from stewardlake.session import (
    broadcast_value,
    materialize,
    scratch_folder,
    shared_folder,
)
from stewardlake.sources.filesystem import Folder

# A block of 768-dimension vectors takes 12 MiB.
BLOCK_ROWS = 4096
MAX_BROADCAST_BLOCKS = 2
POINTS_PER_STEP = 1024

# Groups with more block pairs than this are stored. Each adds a join to the plan, so their number is capped.
MAX_SHUFFLED_PAIRS = 16
MAX_STORED_GROUPS = 32

_BYTES_PER_FLOAT = 4
_BYTES_PER_PROBE = 64
_VECTOR_BYTES_PER_TASK = 1 << 20
_SCORES_PER_PRODUCT = 1 << 20
_PAIRS_PER_RESCORE = 1 << 8
_STRIPES = 64

# Spark's reader decodes thousands of rows from a file at once, regardless of row size.
_PACKED_BATCHES_PER_FILE = 8
_PACKED_POINTS_SCHEMA = struct(group=INT, points=BYTES)
# The bits of `monotonically_increasing_id` that hold the row index within a partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


class StoredPoints:
    """A static set of points that can be reused across calls to `nearest`.

    The first call writes the largest groups to the shared folder, where they remain until `close` is called.
    """

    def __init__(self, points: DataFrame) -> None:
        self._points = points.select("point_id", "embedding", "groups")
        self._clean_up = ExitStack()
        self._parts: tuple[_PackedPoints, DataFrame | None] | None = None

    def parts(self) -> tuple[_PackedPoints, DataFrame | None]:
        """Return the packed points of the stored groups, and the points of the remaining groups if there are any."""
        if self._parts is None:
            spark = self._points.sparkSession
            points = self._points
            group_counts = _explode_groups(points).groupBy("group").count().dropna()
            largest = [
                row.group
                for row in group_counts.orderBy(desc("count"), "group").take(
                    MAX_STORED_GROUPS + 1
                )
            ]
            stored = largest[:MAX_STORED_GROUPS]
            remaining = None
            if stored != largest:
                remaining = points.withColumn(
                    "groups", array_except("groups", lit(stored))
                ).where("size(groups) > 0")
            path = self._clean_up.enter_context(
                Folder(spark, shared_folder(spark)).temporary_subfolder()
            )
            self._parts = (
                _write_packed_points(points, stored, f"{path}/points"),
                remaining,
            )
        return self._parts

    def close(self) -> None:
        """Delete the stored points."""
        self._parts = None
        self._clean_up.close()


class _PackedPoints(NamedTuple):
    """Serialized batches of points, one per row, with a mapping from group name to group ID."""

    rows: DataFrame
    numbers: Mapping[str, int]

    def of(self, groups: Iterable[str]) -> DataFrame:
        group_ids = [self.numbers[group] for group in groups if group in self.numbers]
        return self.rows.where(col("group").isin(group_ids)).select("points")


def nearest(
    probes: DataFrame,
    points: DataFrame | StoredPoints,
    max_k: int,
    dimensions: int = DIMENSIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each probe's top k points by cosine similarity within its groups, breaking ties by lowest point_id.

    Probes and points with invalid embeddings are ignored.

    Args:
        probes: Query vectors with `embedding`, `k` (1 to `max_k`) and the names of the `groups` to search. A probe's
            groups must be disjoint. The remaining columns form its unique key.
        points: Vectors to search, with `point_id`, `embedding` and the names of the `groups` each point belongs to.

    Returns:
        The probe's key columns and k, plus point_id, cosine and a 1-based `rank`.
    """
    if isinstance(points, StoredPoints):
        packed_points, points = points.parts()
    else:
        packed_points = None
        points = points.select("point_id", "embedding", "groups")
    key_cols = [
        name for name in probes.columns if name not in ("embedding", "groups", "k")
    ]
    schema = extend_schema(
        without(probes.schema, "embedding", "groups"), point_id=TEXT, cosine=DOUBLE
    ).toNullable()
    limit_arrow_batch_size(probes.sparkSession)
    probes = materialize(probes.where(is_valid_embedding(col("embedding"), dimensions)))
    probe_count = probes.count()
    probe_bytes = probe_count * (dimensions * _BYTES_PER_FLOAT + _BYTES_PER_PROBE)
    scored_dfs = []
    if (
        probe_count <= MAX_BROADCAST_BLOCKS * block_rows
        and probe_bytes <= get_broadcast_threshold(probes.sparkSession)
    ):
        scored_dfs += _score_with_broadcast(
            probes, packed_points, points, schema, dimensions
        )
    else:
        if packed_points is not None:
            scored_dfs += _score_packed_points(
                probes, packed_points, key_cols, schema, dimensions, block_rows
            )
        if points is not None:
            scored_dfs += _score_in_blocks(
                probes, points, key_cols, schema, dimensions, block_rows
            )
    candidates = (
        reduce(DataFrame.union, scored_dfs)
        if scored_dfs
        else probes.sparkSession.createDataFrame([], schema)
    )
    rank_window = Window.partitionBy(*key_cols).orderBy(desc("cosine"), "point_id")
    # Spark needs a literal bound on the rank to prune candidates before the shuffle.
    is_top_k = (col("rank") <= max_k) & (col("rank") <= col("k"))
    return candidates.withColumn("rank", row_number().over(rank_window)).where(is_top_k)


def _score_with_broadcast(
    probes: DataFrame,
    packed_points: _PackedPoints | None,
    points: DataFrame | None,
    schema: StructType,
    dimensions: int,
) -> Iterator[DataFrame]:
    probe_table = probes.toArrow()
    broadcast_probes = broadcast_value(probes.sparkSession, probe_table)

    def score(batches: Iterable[pa.Table | pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ProbeBlock(broadcast_probes.value, dimensions).best_of(batches)

    def score_packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return score(
            _deserialize_arrow(payload)
            for batch in batches
            for payload in batch["points"]
        )

    if packed_points is not None:
        yield packed_points.of(_rows_by_group(probe_table["groups"])).mapInArrow(
            score_packed, schema
        )
    if points is not None:
        yield repartition_by_size(points, _VECTOR_BYTES_PER_TASK).mapInArrow(
            score, schema
        )


def _score_in_blocks(
    probes: DataFrame,
    points: DataFrame,
    key_cols: list[str],
    schema: StructType,
    dimensions: int,
    block_rows: int,
) -> Iterator[DataFrame]:
    probe_blocks = _block_counts(probes, "probe", block_rows)
    point_blocks = _block_counts(points, "point", block_rows)
    grid = materialize(probe_blocks.join(point_blocks, "group"))
    pair_count = col("probe_blocks") * col("point_blocks")
    large_groups = grid.where(pair_count > MAX_SHUFFLED_PAIRS).orderBy(
        pair_count.desc(), "group"
    )
    largest = [row.group for row in large_groups.take(MAX_STORED_GROUPS)]
    yield _score_block_pairs(
        probes,
        points,
        grid.where(~col("group").isin(largest)),
        key_cols,
        schema,
        dimensions,
    )
    if largest:
        packed_points = _write_packed_points(
            points, largest, scratch_folder(points.sparkSession, "points")
        )
        yield from _score_packed_points(
            probes, packed_points, key_cols, schema, dimensions, block_rows
        )


def _block_counts(df: DataFrame, side: str, block_rows: int) -> DataFrame:
    return (
        _explode_groups(df)
        .groupBy("group")
        .agg(ceil(count("*") / block_rows).alias(f"{side}_blocks"))
    )


def _write_packed_points(
    points: DataFrame, groups: list[str], path: str
) -> _PackedPoints:
    """Serialize the points of `groups` into batches without a shuffle, and write them partitioned by group."""
    group_ids = {group: group_id for group_id, group in enumerate(groups)}

    def pack_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)

        def flush(group: str) -> pa.RecordBatch:
            table = pa.Table.from_batches(buffers.pop(group)).drop_columns("groups")
            table = table.append_column("groups", pa.repeat([group], len(table)))
            return pa.record_batch(
                [np.int32([group_ids[group]]), [_serialize_arrow(table)]],
                _PACKED_POINTS_SCHEMA.names,
            )

        for batch in batches:
            for group, indices in _rows_by_group(batch["groups"]).items():
                while group in group_ids and len(indices):
                    free_slots = POINTS_PER_STEP - sum(map(len, buffers[group]))
                    buffers[group].append(batch.take(indices[:free_slots]))
                    if len(indices) >= free_slots:
                        yield flush(group)
                    indices = indices[free_slots:]
        yield from map(flush, list(buffers))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spill the output to disk until the input is consumed, so the worker's socket never fills in both directions.
        with TemporaryFile() as spill_file:
            with pa.ipc.new_stream(
                spill_file, to_arrow_schema(_PACKED_POINTS_SCHEMA)
            ) as stream:
                for packed_batch in pack_by_group(batches):
                    stream.write(packed_batch)
            spill_file.seek(0)
            yield from pa.ipc.open_stream(spill_file)

    packed_df = points.where(arrays_overlap("groups", lit(groups))).mapInArrow(
        pack, _PACKED_POINTS_SCHEMA
    )
    packed_df.write.option("maxRecordsPerFile", _PACKED_BATCHES_PER_FILE).partitionBy(
        "group"
    ).parquet(path)
    return _PackedPoints(
        points.sparkSession.read.schema(_PACKED_POINTS_SCHEMA).parquet(path), group_ids
    )


def _score_packed_points(
    probes: DataFrame,
    packed_points: _PackedPoints,
    key_cols: list[str],
    schema: StructType,
    dimensions: int,
    block_rows: int,
) -> Iterator[DataFrame]:
    block_counts = _block_counts(probes, "probe", block_rows).where(
        col("group").isin(list(packed_points.numbers))
    )
    for group, block_count in sorted(
        block_counts.collect(), key=lambda row: packed_points.numbers[row.group]
    ):
        group_probes = (
            _explode_groups(probes).where(col("group") == group).drop("group")
        )
        yield _score_probe_partitions(
            group_probes.repartition(block_count, *key_cols),
            packed_points.of([group]),
            schema,
            dimensions,
        )


def _score_probe_partitions(
    blocks: DataFrame, packed_points: DataFrame, schema: StructType, dimensions: int
) -> DataFrame:
    """Score each partition of probes in `blocks` against each partition of `packed_points`, one pair per task."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield pa.record_batch(
                {"probes": [_serialize_arrow(pa.Table.from_batches(block))]}
            )

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, pairs in groupby(rows, lambda row: row["block"].as_py()):
            first = next(pairs)
            points = (
                _deserialize_arrow(pair["points"]) for pair in chain([first], pairs)
            )
            yield from _ProbeBlock(
                _deserialize_arrow(first["probes"]), dimensions
            ).best_of(points)

    packed_probes = blocks.mapInArrow(pack, struct(probes=BYTES)).withColumn(
        "block", spark_partition_id()
    )
    coalesced_points = packed_points.coalesce(
        blocks.sparkSession.sparkContext.defaultParallelism
    )
    # All rows in a task have the same probes, so send them to Python only with the first row.
    first_row_probes = when(
        monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) == 0,
        col("probes"),
    )
    pairs_df = coalesced_points.crossJoin(packed_probes.hint("shuffle_replicate_nl"))
    return pairs_df.select(
        "block", first_row_probes.alias("probes"), "points"
    ).mapInArrow(score, schema)


def _serialize_arrow(table: pa.Table) -> bytes:
    table = table.combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_arrow(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _score_block_pairs(
    probes: DataFrame,
    points: DataFrame,
    grid: DataFrame,
    key_cols: list[str],
    schema: StructType,
    dimensions: int,
) -> DataFrame:
    pair_cols = ["group", "probe_block", "point_block"]
    arrow_schema = to_arrow_schema(schema)

    def group_by_block_pair(
        df: DataFrame, hash_cols: list[str], side: str, other_side: str
    ) -> GroupedData:
        """Hash each row to one block on its own side and replicate it for every block on the other side."""
        return (
            _explode_groups(df)
            .join(broadcast_if_small(grid), "group")
            .withColumn(
                f"{side}_block", pmod(xxhash64(*hash_cols), col(f"{side}_blocks"))
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .select(*df.columns, *pair_cols)
            .repartition(get_shuffle_task_count(df.sparkSession), *pair_cols)
            .groupBy(pair_cols)
        )

    def score(probe_block: pa.Table, point_block: pa.Table) -> pa.Table:
        top_k = list(
            _ProbeBlock(probe_block.drop_columns(pair_cols), dimensions).best_of(
                [point_block]
            )
        )
        return pa.Table.from_batches(top_k) if top_k else arrow_schema.empty_table()

    probe_blocks = group_by_block_pair(probes, key_cols, "probe", "point")
    return probe_blocks.cogroup(
        group_by_block_pair(points, ["point_id"], "point", "probe")
    ).applyInArrow(score, schema)


def _explode_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("group", explode("groups")).withColumn(
        "groups", array("group")
    )


class _ProbeBlock:
    """The valid probes of one block, scored against successive batches of points.

    Points are shortlisted with a fast single-precision product, and only the shortlist is ranked in double precision.
    """

    def __init__(self, probes: pa.Table, dimensions: int) -> None:
        valid_idx, self.vectors = filter_valid_vectors(probes["embedding"], dimensions)
        self.units, self.lengths = normalize_rows(self.vectors), lengths(self.vectors)
        self.labels = probes.drop_columns(["embedding", "groups"]).take(valid_idx)
        self.searching = _rows_by_group(probes["groups"].take(valid_idx))
        self.k = np.asarray(self.labels["k"], dtype=np.int64)
        self.max_k = self.k.max(initial=1)
        self.dimensions = dimensions
        # Each probe's highest approximate scores so far, ascending. A point far below the k-th cannot be in the top k.
        self.leading = np.full((len(valid_idx), self.max_k), -np.inf, dtype=np.float32)
        # Twice the worst-case rounding error of a single-precision dot product of unit vectors.
        self.margin = (dimensions + 4) * np.finfo(np.float32).eps

    def best_of(
        self, batches: Iterable[pa.Table | pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each probe's top k points across all batches. Memory use is independent of the number of points."""
        buffer, max_buffer_rows = [], 2 * self.k.sum()
        for points in batches:
            for chunk in _slices(len(points), POINTS_PER_STEP):
                if len(candidates := self._candidates(points[chunk])):
                    buffer.append(candidates)
                if sum(map(len, buffer)) > max_buffer_rows:
                    buffer = [self._leaders(buffer)]
        if buffer:
            top_k = self._leaders(buffer)
            labelled = self.labels.take(top_k["probe"]).append_column(
                "point_id", top_k["point_id"]
            )
            yield from labelled.append_column("cosine", top_k["cosine"]).to_batches()

    def _leaders(self, candidates: list[pa.Table]) -> pa.Table:
        sort_keys = [
            ("probe", "ascending"),
            ("cosine", "descending"),
            ("point_id", "ascending"),
        ]
        ranked = pa.concat_tables(candidates).combine_chunks().sort_by(sort_keys)
        probe_idx = np.asarray(ranked["probe"])
        return ranked.filter(_positions_within_group(probe_idx) < self.k[probe_idx])

    def _candidates(self, points: pa.Table | pa.RecordBatch) -> pa.Table:
        """Return the points that may be in a probe's top k, at most k per probe and group."""
        points = points.sort_by("point_id")
        valid_idx, vectors = filter_valid_vectors(points["embedding"], self.dimensions)
        matches = [(valid_idx[:0], valid_idx[:0], np.empty(0))]
        for group, members in _rows_by_group(points["groups"].take(valid_idx)).items():
            if group in self.searching:
                # Duplicate vectors tie and the lowest ID wins, so only the first k of them can be in the top k.
                members = members[
                    _count_prior_duplicates(vectors[members]) < self.max_k
                ]
                for probe_idx, member_idx, cosine in self._best(
                    self.searching[group], vectors[members]
                ):
                    matches.append((probe_idx, valid_idx[members[member_idx]], cosine))
        probe_idx, point_idx, cosine = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                "probe": probe_idx,
                "point_id": points["point_id"].take(point_idx),
                "cosine": cosine,
            }
        )

    def _best(
        self, group_probes: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (probe index, index into `vectors`, cosine) arrays for the top k of each given probe's shortlist."""
        units = normalize_rows(vectors)
        point_norms = lengths(vectors)
        for chunk in _slices(
            len(group_probes), max(1, _SCORES_PER_PRODUCT // len(vectors))
        ):
            probe_idx, point_idx = self._shortlist(group_probes[chunk], units)
            dots = np.empty(len(probe_idx))
            # Sum each pair separately: a matrix product can round identical vectors differently, which would break ties.
            for pairs in _slices(len(probe_idx), _PAIRS_PER_RESCORE):
                dots[pairs] = np.multiply(
                    self.vectors[probe_idx[pairs]],
                    vectors[point_idx[pairs]],
                    dtype=np.float64,
                ).sum(1)
            cosine = dots / (self.lengths[probe_idx] * point_norms[point_idx])
            order = np.lexsort((point_idx, -cosine, probe_idx))
            top_k = order[
                _positions_within_group(probe_idx[order]) < self.k[probe_idx[order]]
            ]
            yield probe_idx[top_k], point_idx[top_k], cosine[top_k]

    def _shortlist(
        self, probes: np.ndarray, units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe index, index into `units`) for the pairs to rescore.

        A pair qualifies if its approximate score is at least the probe's k-th best minus the error margin.
        """
        approx_scores = self.units[probes] @ units.T
        self.leading[probes] = np.sort(
            np.hstack([self.leading[probes], _stripe_maxima(approx_scores)])
        )[:, -self.max_k :]
        threshold = self.leading[probes, -self.k[probes]] - self.margin
        row_idx, point_idx = np.divmod(
            np.flatnonzero(approx_scores >= threshold[:, None]), len(units)
        )
        return probes[row_idx], point_idx


def _stripe_maxima(scores: np.ndarray) -> np.ndarray:
    """Approximate each row's top scores without sorting, by taking the maximum of each disjoint column stripe."""
    aligned_width = scores.shape[1] // _STRIPES * _STRIPES
    stripes = scores[:, :aligned_width].reshape(len(scores), -1, _STRIPES)
    return np.hstack([stripes.max(axis=1, initial=-np.inf), scores[:, aligned_width:]])


def _rows_by_group(groups: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    indices_by_group = defaultdict(list)
    for row_idx, names in enumerate(groups.to_pylist()):
        for name in names or ():
            indices_by_group[name].append(row_idx)
    return {name: np.array(indices) for name, indices in indices_by_group.items()}


def _slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


def _positions_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return the number of identical rows that precede each row."""
    seen: Counter[bytes] = Counter()
    counts = np.empty(len(vectors), dtype=np.int64)
    for row_idx, vector_bytes in enumerate(map(np.ndarray.tobytes, vectors)):
        counts[row_idx] = seen[vector_bytes]
        seen[vector_bytes] += 1
    return counts
