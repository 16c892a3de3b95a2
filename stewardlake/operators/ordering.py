"""Row numbers and running aggregates over sequences of any length.

A window function sends all rows of a key, or of the whole table, to one task. These operators instead range-partition
the sorted rows into evenly sized blocks. Each block is processed independently, and a small per-block summary carries
state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from stewardlake.operators.joins import null_safe_join
from stewardlake.operators.keys import last_non_null
from stewardlake.operators.sizing import fits_broadcast_threshold
from stewardlake.session import materialize

_BLOCK_COLUMN = "_block"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_IN_PARTITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    total: str | None = None,
) -> DataFrame:
    """Add consecutive bigint row numbers from `start` as `output_col`, and optionally a row count column `total`."""
    # Break ties by source partition so that a long run of equal rows can span several blocks.
    sorted_df = df.withColumn(_BLOCK_COLUMN, spark_partition_id()).orderBy(
        *order_by, _BLOCK_COLUMN
    )
    index_in_block = monotonically_increasing_id().bitwiseAND(_ROWS_IN_PARTITION_MASK)
    blocks = materialize(
        sorted_df.withColumns(
            {_BLOCK_COLUMN: spark_partition_id(), output_col: index_in_block}
        )
    )

    # Only one count per partition is collected to the driver.
    row_counts = dict(blocks.groupBy(_BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (row_counts.get(block, 0) for block in range(max(row_counts, default=0))),
        initial=start,
    )
    block_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(_BLOCK_COLUMN)
    ]
    numbered_df = blocks.withColumn(output_col, block_offset + col(output_col)).drop(
        _BLOCK_COLUMN
    )
    return (
        numbered_df.withColumn(total, lit(sum(row_counts.values())).cast("bigint"))
        if total
        else numbered_df
    )


@dataclass(frozen=True)
class Sequences:
    """Ordered rows per key, split into blocks so that a long sequence is distributed across tasks."""

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Build sequences in ascending `order_by` order. Rows must be unique on `keys` and `order_by` combined.

        If the whole input fits the broadcast threshold, it is not split and each key forms a single block.
        """
        if fits_broadcast_threshold(df):
            return cls(
                df.withColumn(_BLOCK_COLUMN, lit(0)),
                tuple(keys),
                tuple(order_by),
                is_split=False,
            )
        # Range boundaries are sampled, so materialize the blocks to give every later step the same boundaries.
        blocks = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                _BLOCK_COLUMN, spark_partition_id()
            )
        )
        return cls(
            blocks, tuple(keys), tuple(order_by), is_split=len(blocks.inputFiles()) > 1
        )

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], block_col: str, order_by: Sequence[str]
    ) -> Sequences:
        """Build sequences from rows already assigned to blocks, ordered by `block_col` and then by `order_by`."""
        return cls(
            materialize(df).withColumn(_BLOCK_COLUMN, col(block_col)),
            tuple(keys),
            tuple(order_by),
            is_split=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self.blocks.drop(_BLOCK_COLUMN)

    def with_columns(self, **columns: Column) -> Sequences:
        """Add columns that are computed row by row."""
        return replace(self, blocks=self.blocks.withColumns(columns))

    def with_preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        lasts: Mapping[str, Column] | None = None,
    ) -> Sequences:
        """Add running aggregates over the preceding rows of each sequence, excluding the current row.

        Each entry in `sums` adds a running total, 0 for the first row. Each in `lasts` adds the last non-null value.
        """
        sums, lasts = sums or {}, lasts or {}

        def aggregate_preceding(
            window: WindowSpec, prefix: str = ""
        ) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            totals = {
                prefix + name: coalesce(F.sum(name).over(preceding), lit(0))
                for name in sums
            }
            return totals | {
                prefix + name: last(name, ignorenulls=True).over(preceding)
                for name in lasts
            }

        block_key = [*self.keys, _BLOCK_COLUMN]
        values_df = self.blocks.withColumns({**sums, **lasts})
        partial_df = values_df.withColumns(
            aggregate_preceding(Window.partitionBy(*block_key).orderBy(*self.order))
        )
        if not self.is_split:
            return replace(self, blocks=partial_df)

        summary_df = values_df.groupBy(block_key).agg(
            *(F.sum(name).alias(name) for name in sums),
            *(last_non_null(col(name), self.order).alias(name) for name in lasts),
        )
        cross_block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        carry_cols = aggregate_preceding(cross_block_window, "_carried_")
        # At most one sequence crosses each block boundary, so this has fewer rows than there are blocks.
        carry_df = (
            summary_df.withColumns(
                {**carry_cols, "_continues": row_number().over(cross_block_window) > 1}
            )
            .filter("_continues")
            .select(*block_key, *carry_cols)
        )
        merged_cols = {
            name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in sums
        }
        merged_cols |= {name: coalesce(name, f"_carried_{name}") for name in lasts}
        joined_df = null_safe_join(partial_df, broadcast(carry_df), block_key, "left")
        return replace(
            self, blocks=joined_df.withColumns(merged_cols).drop(*carry_cols)
        )


def rank_rows(
    df: DataFrame, keys: Sequence[str], value: Column, row_id: str, output_col: str
) -> DataFrame:
    """Add the ascending SQL `rank()` of a non-null `value`, partitioned by `keys`, as the bigint column `output_col`.

    `row_id` names a column that is unique within a group. It lets a long run of ties span several blocks.
    """
    value_differs = ~col("_value").eqNullSafe(col("_previous"))
    ranked = (
        Sequences.of(df.withColumn("_value", value), keys, ["_value", row_id])
        .with_preceding(sums={"_ahead": lit(1)}, lasts={"_previous": col("_value")})
        # Compute the rank on the first row of each run of ties, then forward-fill it.
        .with_columns(_own_rank=when(value_differs, col("_ahead") + 1))
        .with_preceding(lasts={"_shared_rank": col("_own_rank")})
    )
    return ranked.rows.select(
        *df.columns, coalesce("_own_rank", "_shared_rank").alias(output_col)
    )
