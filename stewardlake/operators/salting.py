"""Salted many-to-one joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never splits the
right side of a left join. This module instead detects hot keys from a sample and spreads their rows across salt
buckets. All other keys use one bucket and are not replicated. Sampling affects only the plan, never the result.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from stewardlake.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast_threshold,
    get_shuffle_task_count,
)

log = logging.getLogger(__name__)

# Maps each hot key value, which may be null, to its number of salt buckets.
HotKeys = Mapping[Any, int]

# Sample a few thousand rows, or 0.1% of a larger table. A key is hot if it has at least HOT_SAMPLED_ROWS sampled rows.
SAMPLE_BYTES = 100_000
MIN_SAMPLE_FRACTION = 0.001
HOT_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 100

# Salt buckets are hashed to tasks, so each task needs several to balance the load.
SALT_BUCKETS_PER_TASK = 16


def hot_keys(table: DataFrame, key: str) -> HotKeys:
    """Return the most frequent values of `key`, each with one salt bucket per sampled row, up to a cap.

    Small tables are not scanned and return no hot keys.
    """
    if fits_broadcast_threshold(table):
        return {}
    fraction = max(
        MIN_SAMPLE_FRACTION,
        SAMPLE_BYTES / max(estimate_size_bytes(table), SAMPLE_BYTES),
    )
    counts = table.select(key).sample(fraction, seed=0).groupBy(key).count()
    top_keys = (
        counts.filter(col("count") >= HOT_SAMPLED_ROWS)
        .orderBy(desc("count"), key)
        .take(MAX_HOT_KEYS)
    )
    log.info("Found %d hot values of %s", len(top_keys), key)
    max_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_task_count(table.sparkSession)
    return {value: min(count, max_buckets) for value, count in top_keys}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    repeated: HotKeys | None = None,
    row_id: str | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Return `df.join(lookup_df, key, how)`, salting hot keys to avoid skew. Supports inner, left, semi and anti joins.

    Args:
        hot: The hot keys of `df`, sampled from it by default. If `df` is expensive to compute, pass the `hot_keys` of
            its source table instead.
        repeated: The `hot_keys` of a lookup table that may contain many duplicates. Each must occur in `lookup_df`.
        row_id: A column that distinguishes the rows of `df`, hashed to derive the salt. Defaults to the partition ID,
            which also spreads exact duplicates but prevents later filters from being pushed below the join.
        also_on: Additional equi-join keys.
    """
    hot = hot_keys(df, key) if hot is None else hot
    repeated = {
        value: num_buckets
        for value, num_buckets in (repeated or {}).items()
        if value is not None
    }
    join_keys = [key, *also_on]
    lookup_df = lookup_df.filter(col(key).isNotNull())
    if hot:
        num_buckets = _salt_bucket_count(key, hot)
        df = df.withColumn("_row_share", _deterministic_salt(num_buckets, row_id))
        lookup_df = lookup_df.withColumn("_row_share", _explode_salts(num_buckets))
        join_keys.append("_row_share")
    if not repeated:
        return df.join(lookup_df, join_keys, how).drop("_row_share")

    if how not in ("inner", "left"):
        raise ValueError("Only inner and left joins can keep the repeats of a lookup")
    num_buckets = _salt_bucket_count(key, repeated)
    df = df.withColumn("_lookup_share", _explode_salts(num_buckets))
    lookup_df = lookup_df.withColumns(
        {"_lookup_share": _deterministic_salt(num_buckets), "_matched": lit(True)}
    )
    joined_df = df.join(lookup_df, [*join_keys, "_lookup_share"], how)
    # A repeated key always matches in some bucket, so drop the replicated rows that landed in an empty one.
    return joined_df.filter(col("_matched") | (num_buckets == 1)).drop(
        "_row_share", "_lookup_share", "_matched"
    )


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    non_null_keys = {
        value: num_buckets for value, num_buckets in hot.items() if value is not None
    }
    num_buckets = when(col(key).isNull(), hot.get(None, 1))
    if non_null_keys:
        buckets_by_key = create_map(
            *map(lit, chain.from_iterable(non_null_keys.items()))
        )
        num_buckets = num_buckets.when(
            col(key).isin(*non_null_keys), buckets_by_key[col(key)]
        )
    return num_buckets.otherwise(1)


def _deterministic_salt(num_buckets: Column, row_id: str | None = None) -> Column:
    """Derive a salt from the row ID or partition ID. Unlike a random salt, it is stable across task retries."""
    return pmod(F.hash(row_id or spark_partition_id()), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
