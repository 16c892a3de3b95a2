"""How the operators hand work to tasks: in blocks of bounded size, with shared models and saved intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardlake.llm.arrays import run_offsets, slice_by_size
from stewardlake.operators.sizing import limit_arrow_batch_size
from stewardlake.session import (
    materialize,
    scratch_folder,
    temporary_scratch,
    with_settings,
)

BLOCK_BYTES = 4 << 20

# Once a result is written nothing reads its shuffle files again, so they need not wait for the garbage collector.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BYTES_PER_ROW = 64

Columns = Sequence[Any]


def sanitize_text(column: str | Column) -> Column:
    """The text that operators work on: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def key_or_text_hash(key: str, text: str) -> Column:
    """A row's integer key. A row without one goes by a hash of its text, which is at least 2^62."""
    return coalesce(
        col(key).cast("bigint"),
        shiftrightunsigned(xxhash64(sanitize_text(text)), 2) + (1 << 62),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def save(rows: DataFrame) -> DataFrame:
    """Compute `rows` into the shared folder, where lost executors cannot touch them, and free their shuffle files."""
    with with_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


def ensure_stable_order(rows: DataFrame) -> DataFrame:
    """`rows` such that a retried task reads them in the same order. No shuffle promises that, so those are saved."""
    return (
        save(rows)
        if "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
        else rows
    )


def save_and_clean_up(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """`save` what `steps` returns, and remove the tables that it saved on the way."""
    folder = scratch_folder(spark, "table")
    with temporary_scratch(spark), with_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows = steps()
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class _SelfContainedPickle:
    """Unpickles as `value`, even on an executor where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and keeps it from task to task."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def iter_block_slices(
    values: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Slices of a string, binary or integer-list column that hold about `block_bytes`; a larger value stands alone.

    A struct is measured by its first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    is_list = pa.types.is_list(values.type)
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if is_list
        else pc.binary_length(values)
    )
    return slice_by_size(
        sizes.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW, block_bytes
    )


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `compute` derives from blocks of `source`. Nothing else goes to Python."""
    limit_arrow_batch_size(rows.sparkSession, max(block_bytes, BLOCK_BYTES))
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def computed(values: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        parts = (
            _to_record_batch(compute(values[block]), arrow_schema)
            for block in iter_block_slices(values, block_bytes)
        )
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # Without this mark, a filter on one of the fields would be given a second evaluation of its own.
    once = arrow_udf(computed, fields).asNondeterministic()
    result = unique_column_name(rows, "result")
    unpacked = {name: col(result)[name] for name in fields.names}
    return rows.withColumn(result, once(source)).withColumns(unpacked).drop(result)


def map_batches(
    rows: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns in the order of `schema`."""
    limit_arrow_batch_size(rows.sparkSession, BLOCK_BYTES)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        # The worker lives on, and would keep the most that Arrow has ever needed.
        pa.default_memory_pool().release_unused()

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, fields)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds about `size` bytes in each."""
    return (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch[column], size)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by integer `keys` so that no group is split; each comes with its groups' offsets.

    The caller must have bounded the size of a group.
    """

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        if len(offsets := group_offsets(held)) > 2:
            yield held[: offsets[-2]], offsets[:-1]
            held = held[offsets[-2] :]
    if held:
        yield held, group_offsets(held)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
