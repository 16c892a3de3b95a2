"""Large static lookup tables, bucketed by join key so that repeated joins do not shuffle them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from stewardlake.operators.joins import filter_by_batch_keys
from stewardlake.operators.salting import hot_keys
from stewardlake.operators.sizing import (
    fits_broadcast_threshold,
    get_shuffle_task_count,
)
from stewardlake.session import scratch_folder
from stewardlake.sources.formats import DENSE_PARQUET

_MIN_BYTES_PER_BUCKET = 1 << 20


def write_bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Write `df` bucketed by `key`. Input hash-partitioned by `key` into `buckets` partitions gives one file each."""
    spark = df.sparkSession
    name = f"lookup_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(
        name,
        DENSE_PARQUET.name,
        path=scratch_folder(spark, "lookup"),
        **DENSE_PARQUET.options,
    )
    bucketed_df = spark.table(name)
    # Dropping an external table keeps its files, and the resolved DataFrame retains the bucketing metadata.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


class BucketedLookup:
    """A deduplicated lookup table with at most a few rows per key, bucketed by that key so joins do not shuffle it.

    `size` is the approximate size in bytes and determines the number of buckets.
    """

    def __init__(self, df: DataFrame, key: str, size: int) -> None:
        buckets = min(
            get_shuffle_task_count(df.sparkSession), 1 + size // _MIN_BYTES_PER_BUCKET
        )
        self.key = key
        self.rows = write_bucketed(
            df.filter(col(key).isNotNull()).repartition(buckets, key).distinct(),
            key,
            buckets,
        )

    def added_to(self, batch_df: DataFrame) -> DataFrame:
        """Left join a materialized batch to the lookup table, using a broadcast join for hot keys."""
        if fits_broadcast_threshold(batch_df):
            # A left join cannot broadcast its left side, so prefilter the lookup table to the batch keys.
            return batch_df.join(
                filter_by_batch_keys(self.rows, batch_df, [self.key]), self.key, "left"
            )
        hot_values = hot_keys(batch_df, self.key)
        if not hot_values:
            return batch_df.join(self.rows, self.key, "left")
        is_hot = col(self.key).isNull() | col(self.key).isin(
            [value for value in hot_values if value is not None]
        )
        non_hot_df = batch_df.filter(~is_hot).join(self.rows, self.key, "left")
        return non_hot_df.union(
            batch_df.filter(is_hot).join(
                broadcast(self.rows.filter(is_hot)), self.key, "left"
            )
        )
