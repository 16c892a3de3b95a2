"""Deduplicate a table to one row per key.

When filtering on `row_number() = 1`, Spark keeps only the top row per key in each task before the shuffle. A key with
millions of versions or duplicates therefore shuffles just one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, max_by, struct, when


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`."""
    return _deduplicate_by_key(df, keys, map(desc, order_by))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key when sorted by `order_by`."""
    return _deduplicate_by_key(df, keys, map(asc, order_by))


def last_non_null(value: Column, order_by: Sequence[str]) -> Column:
    """Return an aggregate expression for the last non-null value when sorted by `order_by`."""
    return max_by(value, when(value.isNotNull(), struct(*order_by)))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
