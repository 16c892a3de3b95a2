"""Size checks for choosing between a cheap plan for small inputs and a distributed plan for large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_LOOKUP_BYTES = 4 << 20
MAX_BATCH_BYTES = 4 << 20

_MIN_BYTES_PER_TASK = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")` without running a job. Tends to overestimate joins and aggregates."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """How many bytes may go to a single task: `spark.sql.autoBroadcastJoinThreshold`, where -1 allows none."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's automatic broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a low-cardinality table, such as a code list, unless it exceeds `MAX_LOOKUP_BYTES`.

    A shuffle on so few keys would be skewed, so the hint applies even when automatic broadcasts are disabled.
    """
    return (
        broadcast(lookup_df)
        if estimate_size_bytes(lookup_df) <= MAX_LOOKUP_BYTES
        else lookup_df
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jconf.filesMaxPartitionBytes()


def get_min_split_bytes(spark: SparkSession) -> int:
    """Return the smallest split size, in bytes, that Spark uses when spreading a file scan across all cores."""
    return spark._jconf.filesOpenCostInBytes()


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for a large table, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = MAX_BATCH_BYTES
) -> None:
    """Cap the session's Arrow batch size. It is read at execution time, so it cannot be scoped to a block of code.

    Several copies of each batch are held off-heap, where Spark does not account for them.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > max_bytes:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def repartition_by_size(
    df: DataFrame, bytes_per_task: int, split_bytes: int | None = None
) -> DataFrame:
    """Repartition a small but compute-heavy input into one partition per `bytes_per_task`, up to the number of cores.

    `split_bytes` is the size at which Spark would create another partition anyway, by default the file split size. An
    input that already uses every core that way is returned unchanged, so large inputs are never shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // bytes_per_task)
    if num_partitions <= 1 or size_bytes >= num_cores * (
        split_bytes or get_max_split_bytes(spark)
    ):
        return df
    return df.repartition(num_partitions)


def repartition_by_key(df: DataFrame, unique_key: str) -> DataFrame:
    """Hash-partition rows evenly across all cores, for expensive work where small partitions must not be coalesced."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(
        min(get_shuffle_task_count(spark), target_partitions), unique_key
    )
