"""A log-structured index of sparse suffix arrays for finding candidate long duplicate substrings.

A *window* is a substring of `min_bytes` within one document. Each window selects a minimizer: the suffix starting in it
whose leading bytes have the lowest hash. Identical windows select the same relative position, and adjacent windows
usually share a minimizer, so 200-byte windows sample about one suffix in 85. A window can therefore be a duplicate only
if its suffix *matches*, meaning that another selected suffix starts with the same `PREFIX_BYTES`.

Each batch of suffixes is sorted into its own array, merge-scanned against the existing levels for matches, and then
added as a new level. Levels of equal size are merged, so `n` batches leave about log2(n) levels. All arrays are
bucketed identically by prefix, so only the new batch is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stewardlake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    run_offsets,
    count_occurrences,
)
from stewardlake.llm.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    Columns,
    split_batches,
    map_batches,
    save,
)
from stewardlake.session import scratch_folder, with_settings

PREFIX_BYTES = 32

_CHUNK_BYTES = 1 << 17
_RUNS_PER_LOAD = 50_000
_POSITION_MASK = np.uint64((1 << 24) - 1)


class IndexLevel(NamedTuple):
    """A stored suffix array and the number of batches merged into it."""

    batches: int
    suffixes: DataFrame


class SuffixIndex:
    """Suffix array levels stored in the shared folder. Set `buckets` so each task gets a few million suffixes."""

    def __init__(self, spark: SparkSession, buckets: int) -> None:
        self._spark = spark
        self._buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        self.levels: list[IndexLevel] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch by `prefix` and return its matching rows, along with the earlier rows that they match."""
        # Defer compaction until the next batch arrives, to avoid an unused merge after the last batch.
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            newer = self.levels.pop()
            older = self.levels.pop()
            # Suffixes that share a prefix have all been returned already, so it is safe to deduplicate them.
            merged = older.suffixes.union(newer.suffixes).dropDuplicates(["prefix"])
            self.levels.append(IndexLevel(2 * older.batches, self._store(merged)))

        batch = self._store(suffixes.repartition(self._buckets, "prefix"))
        existing = (
            level.suffixes.withColumn("is_new", lit(False)) for level in self.levels
        )
        combined = reduce(
            DataFrame.union, existing, batch.withColumn("is_new", lit(True))
        )
        prefix_window = Window.partitionBy("prefix")
        is_match = (count("*").over(prefix_window) > 1) & F.max("is_new").over(
            prefix_window
        )
        self.levels.append(IndexLevel(1, batch))
        return save(
            combined.withColumn("matches", is_match)
            .filter("matches")
            .select(suffixes.columns)
        )

    def _store(self, suffixes: DataFrame) -> DataFrame:
        """Write a bucketed level. Spark needs a named table for this; it is dropped, leaving the files and layout."""
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        # A union preserves its inputs' bucketing only for a column that a projection has renamed.
        renamed = suffixes.withColumnRenamed("prefix", "sort_key")
        writer = (
            renamed.write.format("parquet")
            .bucketBy(self._buckets, "sort_key")
            .sortBy("sort_key")
        )
        with with_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            writer.saveAsTable(table_name, path=scratch_folder(self._spark, "level"))
        try:
            return self._spark.table(table_name).withColumnRenamed("sort_key", "prefix")
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def select_suffix_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Group all windows of the input rows (id, checksum, bytes) into runs.

    A run covers `windows` consecutive windows from `start` and has the `prefix` of their selected suffix. Each task
    resolves duplicates locally where it can: a run is `repeated` if its exact bytes recur nearby, and `matched` if its
    prefix does. Only one of those runs is `indexed`, so frequent prefixes do not skew the index.
    """

    def iter_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in split_batches(batches, "bytes"):
            data = RaggedArray.from_binary(batch["bytes"])
            for chunk_start in range(0, len(data.values) - min_bytes + 1, _CHUNK_BYTES):
                buffer.append(_build_chunk_runs(batch, data, chunk_start, min_bytes))
                if sum(map(len, buffer)) >= _RUNS_PER_LOAD:
                    yield pa.concat_batches(buffer)
                    buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def flag_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Cache of the most recently matched prefixes, all of which are already indexed.
        prefix_cache = pa.array([], pa.large_binary())
        for runs in iter_run_batches(batches):
            repeated = np.asarray(runs["prefix"].is_null())
            prefixes = runs["prefix"].fill_null(b"")
            (counts, is_first), is_cached = count_occurrences(prefixes), np.asarray(
                pc.is_in(prefixes, prefix_cache)
            )
            matched = ~repeated & ((counts > 1) | is_cached)
            yield *runs.columns, repeated, matched, ~repeated & is_first & ~is_cached
            prefix_cache = pa.concat_arrays(
                [prefixes.filter(matched & is_first), prefix_cache]
            ).unique()[:_RUNS_PER_LOAD]

    location_schema = "id bigint, checksum int, start int, windows int"
    return map_batches(
        texts,
        f"{location_schema}, prefix binary, repeated boolean, matched boolean, indexed boolean",
        flag_runs,
    )


def substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Return the byte substrings with the given starts and lengths as an Arrow array."""
    if isinstance(lengths, int):
        rows = sliding_window_view(data, lengths)[starts]
        return RaggedArray(
            rows.reshape(-1), np.arange(len(starts) + 1) * lengths
        ).to_binary()
    # Copy the bytes: Arrow never releases a memoryview, which would leak the underlying batch.
    ends = (starts + lengths).tolist()
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts.tolist(), ends)],
        pa.binary(),
    )


def _build_chunk_runs(
    batch: pa.RecordBatch, data: RaggedArray, first: int, min_bytes: int
) -> pa.RecordBatch:
    prefix_bytes = min(PREFIX_BYTES, min_bytes // 2)
    chunk = data.values[first : first + _CHUNK_BYTES + min_bytes - 1]
    minimizers = _find_minimizers(
        chunk[: len(chunk) - prefix_bytes + 8], min_bytes - prefix_bytes + 1
    )

    # Also split runs at each document's start and after its last window, then drop windows that span documents.
    doc_bounds = np.concatenate([data.offsets, data.offsets - min_bytes + 1]) - first
    run_bounds = np.union1d(
        run_offsets(minimizers),
        doc_bounds[(doc_bounds > 0) & (doc_bounds < len(minimizers))],
    )
    starts = first + run_bounds[:-1]
    windows = np.diff(run_bounds)
    in_document = (
        starts + min_bytes
        <= data.offsets[np.searchsorted(data.offsets, starts, "right")]
    )
    starts = starts[in_document]
    windows = windows[in_document]
    prefixes = substrings(chunk, minimizers[starts - first], prefix_bytes)

    # Periodic text selects a suffix in every period. Merge its identical runs into one that is marked as repeated.
    candidates = np.flatnonzero(count_occurrences(prefixes)[0] > 1)
    counts, is_first = count_occurrences(
        substrings(data.values, starts[candidates], windows[candidates] + min_bytes - 1)
    )
    distinct = np.delete(np.arange(len(starts)), candidates[~is_first])
    repeated = candidates[counts > 1]
    merged = np.setxor1d(
        starts[repeated], starts[repeated] + windows[repeated], assume_unique=True
    ).reshape(-1, 2)

    starts = np.append(starts[distinct], merged[:, 0])
    row_indices = np.searchsorted(data.offsets, starts, "right") - 1
    runs = {
        "id": batch["id"].take(row_indices),
        "checksum": batch["checksum"].take(row_indices),
        "start": starts - data.offsets[row_indices],
        "windows": np.append(windows[distinct], merged[:, 1] - merged[:, 0]),
        "prefix": pa.concat_arrays(
            [prefixes.take(distinct), pa.nulls(len(merged), prefixes.type)]
        ),
    }
    return pa.record_batch(runs)


def _find_minimizers(data: np.ndarray, choices: int) -> np.ndarray:
    """For each window of `choices` positions, return the leftmost position whose 8-byte n-gram has the lowest hash."""
    ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    minima = (ngrams * GOLDEN_GAMMA & ~_POSITION_MASK) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    window_size = 1
    while step := min(window_size, choices - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return (minima & _POSITION_MASK).view(np.int64)
