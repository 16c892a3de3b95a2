"""Exact order statistics per group.

Spark's `percentile` collects each group's values in one task's memory. This module computes value counts first and
then their cumulative sums in blocks, so it scales to any number of rows and distinct values per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from stewardlake.operators.joins import null_safe_join
from stewardlake.operators.ordering import Sequences
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class Distribution:
    """Frequency distribution of the non-null values of `value_col`, cast to double and grouped by `keys`.

    `weight` names an optional frequency weight column. By default, every row counts once.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        weight: str | None = None,
    ) -> None:
        self.keys = list(keys)
        counts_df = (
            df.filter(col(value_col).isNotNull())
            .groupBy(*keys, col(value_col).cast("double").alias("value"))
            .agg((F.sum(weight) if weight else count("*")).alias("copies"))
        )
        self._ascending = Sequences.of(counts_df, keys, ["value"])

    @property
    def counts(self) -> DataFrame:
        """One row per group and `value`, with its frequency in `copies`."""
        return self._ascending.rows

    def summary(self) -> DataFrame:
        """Return value_count, mean, sample std, minimum, q1, median, q3 and maximum for each group."""
        totals_df = self.counts.groupBy(self.keys).agg(
            expr("sum(copies) AS value_count"),
            expr("sum(value * copies) / sum(copies) AS mean"),
        )
        cumulative_df = self._ascending.with_preceding(
            sums={"smaller": col("copies")}
        ).rows
        return (
            null_safe_join(cumulative_df, totals_df, self.keys)
            .groupBy(*self.keys, "value_count", "mean")
            .agg(
                expr(
                    "sqrt(try_divide(sum(copies * pow(value - mean, 2)), value_count - 1)) AS std"
                ),
                F.min("value").alias("minimum"),
                *(
                    _quantile(fraction).alias(name)
                    for name, fraction in QUARTILES.items()
                ),
                F.max("value").alias("maximum"),
            )
        )

    def fences(self, iqr_factor: float) -> DataFrame:
        """Return the summary with Tukey's low_fence and high_fence, `iqr_factor` * IQR beyond the quartiles."""
        margin = iqr_factor * (col("q3") - col("q1"))
        return self.summary().withColumns(
            {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
        )


def find_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, iqr_factor: float
) -> DataFrame:
    """Return rows strictly outside their group's fences, with the `side` ('low' or 'high') and the `fence` crossed."""
    fences_df = (
        Distribution(df, keys, value_col)
        .fences(iqr_factor)
        .select(*keys, "low_fence", "high_fence")
    )
    is_low = col(value_col) < col("low_fence")
    is_high = col(value_col) > col("high_fence")
    # Materialize the fences so their size is known and they can be broadcast, which avoids shuffling the input.
    joined_df = null_safe_join(df, broadcast_if_small(materialize(fences_df)), keys)
    return joined_df.filter(is_low | is_high).select(
        *df.columns,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, col("low_fence")).otherwise(col("high_fence")).alias("fence"),
    )


def _quantile(fraction: float) -> Column:
    """Interpolate linearly at the zero-based position fraction * (n - 1) of the sorted values."""

    def value_at(index: Column) -> Column:
        return F.max(when(col("smaller") <= index, col("value")))

    position = fraction * (col("value_count") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
