"""Semi and anti joins between a small batch and a large table, and null-safe joins on grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stewardlake.operators.sizing import fits_broadcast_threshold


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose keys appear in `batch_df`.

    If the batch keys fit the broadcast threshold, Spark broadcasts them and scans the table without shuffling it.
    Otherwise they are deduplicated first to avoid hot keys.
    """
    keys_df = batch_df.select(*keys)
    return table_df.join(
        keys_df if fits_broadcast_threshold(keys_df) else keys_df.distinct(),
        list(keys),
        "left_semi",
    )


def get_new_rows(
    batch_df: DataFrame, table_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in a much larger table. Expects one batch row per key.

    An anti join can broadcast only its right side, so it would shuffle all of `table_df`. Prefiltering `table_df` to
    the batch keys with a semi join lets a small batch be checked with one scan of the key columns.
    """
    keys = list(keys)
    return batch_df.join(
        table_df.select(keys).join(batch_df.select(keys), keys, "left_semi"),
        keys,
        "left_anti",
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on grouping keys, treating nulls as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
