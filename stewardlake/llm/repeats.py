"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

The suffix index prunes nearly all windows. The remaining candidates are fetched and compared in full with others that
share their prefix, to find the false positives. Searching for unique windows rather than duplicates makes every step
an aggregation, so the cost stays linear even for a passage that appears in a third of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from stewardlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    count_occurrences,
)
from stewardlake.llm.runtime import (
    Columns,
    key_or_text_hash,
    split_batches,
    map_batches,
    save,
    save_and_clean_up,
    sanitize_text,
    unique_column_name,
    align_batches_to_groups,
    with_computed_columns,
)
from stewardlake.llm.suffix_index import SuffixIndex, select_suffix_runs, substrings
from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import get_shuffle_task_count

MIN_BYTES = 200
# Maximum number of runs with the same prefix to compare in one task. Larger groups are distributed by window.
MAX_RUNS_PER_GROUP = 64
SUFFIXES_PER_BUCKET = 2_000_000

_WINDOWS_PER_COMPARISON = 20_000
_DOCUMENT_KEYS = ["id", "checksum"]
_RUN_COLUMNS = [*_DOCUMENT_KEYS, "start", "windows"]


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    batches: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `removed_spans`, the maximal byte ranges (start, end) covered by duplicate substrings, and the `kept` bytes.

    A substring of `min_bytes` UTF-8 bytes is a duplicate if it also starts at another position in any row, including
    its own. All occurrences are removed, so a duplicate row loses all its text, and `kept` may begin or end
    mid-character. Text that is null or shorter than `min_bytes` has no spans. Keys only distribute the work and may be
    null or duplicated. `batches` sets the number of indexing batches and does not affect the result.
    """
    if min_bytes < 16 or batches < 1:
        raise ValueError(
            "A repeat needs at least 16 bytes, and the index at least one batch"
        )
    spark = documents.sparkSession
    content = sanitize_text(text).cast("binary")
    join_keys = (
        key_or_text_hash(key, text).alias("id"),
        F.hash(sanitize_text(text)).alias("checksum"),
    )
    texts = documents.select(*join_keys, content.alias("bytes"))

    def find_spans() -> DataFrame:
        runs = save_and_clean_up(
            spark, lambda: _find_candidate_runs(texts, min_bytes, batches)
        )
        runs_with_bytes = save(
            _attach_run_bytes(texts, runs.filter("group IS NOT NULL"), min_bytes)
        )
        unique = _find_unique_windows_by_bytes(
            runs_with_bytes.filter("NOT crowded"), min_bytes
        )
        unique = unique.union(
            _find_unique_windows_by_hash(runs_with_bytes.filter("crowded"), min_bytes)
        )
        weighted_runs = runs.select(*_RUN_COLUMNS, lit(1).alias("weight")).union(
            unique.withColumn("weight", lit(-1))
        )
        return _covered_spans(weighted_runs, min_bytes)

    temp_col = unique_column_name(documents, "found")
    spans = save_and_clean_up(spark, find_spans).select(struct("*").alias(temp_col))
    join_condition = [
        col(temp_col)[name] == value for name, value in zip(_DOCUMENT_KEYS, join_keys)
    ]
    joined = documents.join(spans, join_condition, "left").withColumn(
        temp_col, coalesce(col(temp_col)["spans"], array())
    )
    deduplicated = with_computed_columns(
        joined, struct(content.alias("bytes"), temp_col), "kept binary", _remove_spans
    )
    return deduplicated.withColumn("removed_spans", col(temp_col)).drop(temp_col)


def _find_candidate_runs(texts: DataFrame, min_bytes: int, batches: int) -> DataFrame:
    """Return runs that may contain duplicate windows. `group` is the prefix hash, or null for confirmed duplicates."""
    spark = texts.sparkSession
    runs = save(select_suffix_runs(texts, min_bytes))
    index = SuffixIndex(
        spark,
        max(
            spark.sparkContext.defaultParallelism,
            -(-runs.count() // SUFFIXES_PER_BUCKET),
        ),
    )
    suffixes = runs.filter("indexed").select(*_RUN_COLUMNS, "prefix")
    matches = [
        index.add(suffixes.filter(pmod(F.hash("id"), lit(batches)) == batch))
        for batch in range(batches)
    ]
    candidates = reduce(
        DataFrame.union,
        matches,
        runs.filter("matched OR repeated").select(*_RUN_COLUMNS, "prefix"),
    )
    return candidates.select(
        *_RUN_COLUMNS,
        when(col("prefix").isNotNull(), xxhash64("prefix")).alias("group"),
    ).distinct()


def _attach_run_bytes(texts: DataFrame, runs: DataFrame, min_bytes: int) -> DataFrame:
    """Attach the `bytes` covered by each run's windows, and flag groups above `MAX_RUNS_PER_GROUP` as `crowded`."""
    skewed_groups = (
        runs.groupBy("group")
        .agg((count("*") > MAX_RUNS_PER_GROUP).alias("crowded"))
        .filter("crowded")
    )
    runs = salted_join(runs, skewed_groups, "group", "left", row_id="id").fillna(
        {"crowded": False}
    )
    document_runs = runs.groupBy(_DOCUMENT_KEYS).agg(
        collect_list(struct("start", "windows", "group", "crowded")).alias("runs")
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_batches(batches, "bytes"):
            data = RaggedArray.from_binary(block["bytes"])
            row = lengths_to_row_indices(block["runs"].value_lengths().to_numpy())
            start, windows, group, is_skewed = block["runs"].flatten().flatten()
            run_bytes = substrings(
                data.values,
                data.offsets[row] + start.to_numpy(),
                windows.to_numpy() + min_bytes - 1,
            )
            yield block["id"].take(row), block["checksum"].take(
                row
            ), start, group, is_skewed, run_bytes

    schema = "id bigint, checksum int, start int, group bigint, crowded boolean, bytes binary"
    return map_batches(texts.join(document_runs, _DOCUMENT_KEYS), schema, extract_bytes)


def _find_unique_windows_by_bytes(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Find runs of windows that occur once by comparing the bytes of all windows of a group in a single task."""

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in align_batches_to_groups(batches, "group"):
            run_counts, is_first = count_occurrences(batch["bytes"])
            has_unique_run = np.repeat(
                np.minimum.reduceat(run_counts, offsets[:-1]) == 1, np.diff(offsets)
            )
            data = RaggedArray.from_binary(batch["bytes"])
            windows = (data.lengths - min_bytes + 1) * (is_first & has_unique_run)
            for groups in slice_by_size(
                np.add.reduceat(windows, offsets[:-1]), _WINDOWS_PER_COMPARISON
            ):
                first = offsets[groups.start]
                end = offsets[groups.stop]
                row = first + lengths_to_row_indices(windows[first:end])
                shift = concat_ranges(0, windows[first:end])
                occurrences, _ = count_occurrences(
                    substrings(data.values, data.offsets[row] + shift, min_bytes)
                )
                unique = np.flatnonzero((occurrences == 1) & (run_counts[row] == 1))
                run_bounds = run_offsets(row[unique], unique - np.arange(len(unique)))
                row = row[unique[run_bounds[:-1]]]
                shift = shift[unique[run_bounds[:-1]]]
                start = batch["start"].to_numpy()[row] + shift
                yield batch["id"].take(row), batch["checksum"].take(
                    row
                ), start, np.diff(run_bounds)

    partitioned = runs.repartition(
        get_shuffle_task_count(runs.sparkSession), "group"
    ).sortWithinPartitions("group")
    return map_batches(
        partitioned, "id bigint, checksum int, start int, windows int", compare_windows
    )


def _find_unique_windows_by_hash(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Find windows that occur once by counting identical runs and then the 128-bit hashes of their windows."""
    # The location is used only when the count is 1, so the per-column minimums cannot mix values from different rows.
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start")]
    distinct_runs = runs.groupBy("bytes").agg(
        count("*").alias("copies"), *location_aggs
    )
    exploded = distinct_runs.withColumn(
        "shift", explode(sequence(lit(0), length("bytes") - min_bytes))
    )
    window = substring("bytes", col("shift") + 1, min_bytes)
    windows = exploded.withColumn("start", col("start") + col("shift"))
    window_counts = windows.groupBy(xxhash64(window), xxhash64(lit(1), window)).agg(
        F.sum("copies").alias("n"), *location_aggs
    )
    return window_counts.filter("n = 1").select(
        *_DOCUMENT_KEYS, "start", lit(1).alias("windows")
    )


def _covered_spans(weighted_runs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's byte `spans` covered by windows with a positive total weight."""

    def merge_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in align_batches_to_groups(batches, *_DOCUMENT_KEYS):
            # Pack the document index into the high 32 bits so that one sweep-line pass handles all documents.
            starts = (lengths_to_row_indices(np.diff(offsets)) << 32) + batch[
                "start"
            ].to_numpy()
            weight = batch["weight"].to_numpy()
            positions, inverse = np.unique(
                np.append(starts, starts + batch["windows"].to_numpy()),
                return_inverse=True,
            )
            positive = np.flatnonzero(
                np.bincount(inverse, np.append(weight, -weight)).cumsum() > 0
            )
            starts = positions[positive]
            ends = positions[positive + 1] + min_bytes - 1
            is_span_start = starts > np.append(-1, ends[:-1])
            starts = starts[is_span_start]
            ends = ends[np.roll(is_span_start, -1)]
            document_offsets = run_offsets(starts >> 32)
            row = offsets[starts[document_offsets[:-1]] >> 32]
            spans = pa.StructArray.from_arrays(
                [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
            )
            yield batch["id"].take(row), batch["checksum"].take(
                row
            ), pa.ListArray.from_arrays(document_offsets, spans)

    schema = "id bigint, checksum int, spans array<struct<start: int, end: int>>"
    return map_batches(
        weighted_runs.repartition(*_DOCUMENT_KEYS).sortWithinPartitions(
            *_DOCUMENT_KEYS
        ),
        schema,
        merge_intervals,
    )


def _remove_spans(rows: pa.StructArray) -> Columns:
    deduplicated = []
    spans = rows.field(1)
    endpoints = np.stack(
        [field.to_numpy() for field in spans.flatten().flatten()], axis=1
    ).reshape(-1)
    for data, row_endpoints in zip(
        rows.field(0).to_pylist(),
        RaggedArray(endpoints, 2 * lengths_to_offsets(spans.value_lengths())).rows(),
    ):
        bounds = [0, *row_endpoints.tolist(), len(data)]
        deduplicated.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return [deduplicated]
