"""Split a corpus into size-bounded shards with extendible hashing, using only DataFrame operations.

A bucket holds the keys whose hash starts with its prefix. Only buckets over the size limit are split, on the next bit,
so as the corpus grows a document can only move to a child of its current shard. Bucket sizes are computed from hashes
and byte counts alone; the text is shuffled once, at write time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stewardlake.llm.runtime import save, unique_column_name
from stewardlake.operators.ordering import number_rows
from stewardlake.operators.sizing import broadcast_if_small

HASH_BITS = 62
MAX_SHARD_BYTES = 32 << 20

# Extra prefix bits to evaluate per pass, beyond those needed for an even split of the largest bucket.
_LOOK_AHEAD = 4


def key_hash(key: Column) -> Column:
    """Hash a key for bucketing by its leading bits. Keys are cast to string, so their integer type does not matter."""
    return shiftrightunsigned(xxhash64(key.cast("string")), 64 - HASH_BITS)


def build_directory(
    documents: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per non-empty bucket: `depth`, `prefix`, `n_documents`, `n_bytes` and `largest` document size.

    A document's size is the UTF-8 byte length of its text, or 0 if the text is null. A bucket exceeds `max_bytes` only
    if all its rows have the same hash, as with duplicate or null keys.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = save(
        documents.select(
            key_hash(col(key)).alias("hash"), _byte_length(text).alias("n_bytes")
        )
    )
    largest_bucket_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    must_split = (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))
    leaves, min_depth = [], 0
    while largest_bucket_bytes is not None:
        max_depth = min(
            HASH_BITS,
            min_depth + (largest_bucket_bytes // max_bytes).bit_length() + _LOOK_AHEAD,
        )
        buckets = save(_compute_bucket_sizes(pending, min_depth, max_depth))
        parents = buckets.filter(must_split).select(
            (col("depth") + 1).alias("depth"), col("prefix").alias("parent")
        )
        candidates = buckets.filter(~must_split).withColumn(
            "parent", shiftright("prefix", 1)
        )
        leaves += [
            candidates.filter("depth = 0"),
            candidates.join(parents, ["depth", "parent"], "left_semi"),
        ]

        oversized = buckets.filter(must_split & (col("depth") == max_depth))
        largest_bucket_bytes = oversized.agg(F.max("n_bytes")).first()[0]
        in_bucket = _hash_prefix(col("hash"), lit(max_depth)) == col("prefix")
        pending = pending.join(
            broadcast_if_small(oversized.select("prefix")), in_bucket, "left_semi"
        )
        min_depth = max_depth
    return save(
        reduce(DataFrame.unionByName, leaves).select(
            "depth", "prefix", "n_documents", "n_bytes", "largest"
        )
    )


def assign_shards(
    documents: DataFrame,
    directory: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Add a `shard` column ('s' plus the bucket's prefix bits) to the rows that `directory` was built from.

    Rows with identical hashes, such as duplicates, go to a chain of overflow shards with names like 's0110-3'. Every
    shard therefore fits in `max_bytes`, except that an oversized document gets a shard of its own.
    """
    bucket_col = unique_column_name(documents, "bucket")
    position_col = unique_column_name(documents, "place")
    joined = _join_directory(documents, directory, key, bucket_col)
    shard_name = _shard_name(col(bucket_col))

    def overflows(entry: Column) -> Column:
        return (entry["n_bytes"] > max_bytes) & (entry["n_documents"] > 1)

    if directory.filter(overflows(struct("n_bytes", "n_documents"))).isEmpty():
        return joined.withColumn("shard", shard_name).drop(bucket_col)
    # Wrap each row in a struct to avoid name collisions with the temporary columns that number_rows adds.
    overflow_rows = joined.filter(overflows(col(bucket_col))).select(
        struct("*").alias("row"), shard_name.alias("chain")
    )
    numbered = number_rows(overflow_rows, ["chain"], "place", start=0).select(
        "row.*", col("place").alias(position_col)
    )
    rows_per_shard = greatest(lit(1), floor(max_bytes / col(bucket_col)["largest"]))
    chained = numbered.withColumn(
        "shard", concat_ws("-", shard_name, floor(col(position_col) / rows_per_shard))
    ).drop(position_col)
    return (
        joined.filter(~overflows(col(bucket_col)))
        .withColumn("shard", shard_name)
        .unionByName(chained)
        .drop(bucket_col)
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    max_bytes: int = MAX_SHARD_BYTES,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write all rows to `shards/shard=NAME` under a new folder, then write `directory`, and return the stored rows.

    Empty input produces an empty directory table and no shards.
    """
    directory = build_directory(documents, max_bytes, key=key, text=text)
    assigned = assign_shards(documents, directory, max_bytes, key=key)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        f"{folder}/shards"
    )
    directory.write.parquet(f"{folder}/directory")
    return documents.sparkSession.read.schema(assigned.schema).parquet(
        f"{folder}/shards"
    )


def look_up_shards(
    spark: SparkSession, folder: str, keys: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Add the `shard` that each key maps to (the base name for an overflow chain), or null if its bucket is empty."""
    bucket_col = unique_column_name(keys, "bucket")
    joined = _join_directory(
        keys, spark.read.parquet(f"{folder}/directory"), key, bucket_col
    )
    return joined.withColumn("shard", _shard_name(col(bucket_col))).drop(bucket_col)


def _join_directory(
    df: DataFrame, directory: DataFrame, key: str, name: str
) -> DataFrame:
    """Add each row's directory entry as the struct column `name`.

    The index has roughly one slot per bucket. A shallower bucket spans several slots, while the few deeper buckets
    share a slot and are distinguished by their full prefix, so a single deep split never doubles the index.
    """
    index_bits = lit(directory.count().bit_length())
    slot_col = unique_column_name(df, "slot")
    entry = col(name)
    hash_start, hash_end = (
        call_function("shiftleft", col("prefix") + offset, HASH_BITS - col("depth"))
        for offset in (0, 1)
    )
    slots = explode(
        sequence(
            _hash_prefix(hash_start, index_bits), _hash_prefix(hash_end - 1, index_bits)
        )
    )
    index = directory.select(
        slots.alias(slot_col), struct(*directory.columns).alias(name)
    )
    hashed = key_hash(col(key))
    join_condition = (col(slot_col) == _hash_prefix(hashed, index_bits)) & (
        entry["prefix"] == _hash_prefix(hashed, entry["depth"])
    )
    return df.join(broadcast_if_small(index), join_condition, "left").drop(slot_col)


def _compute_bucket_sizes(df: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Aggregate every non-empty bucket from `min_depth` to `max_depth`, rolling up from the deepest level."""
    deepest = df.groupBy(_hash_prefix(col("hash"), lit(max_depth))).agg(
        count("*").alias("n_documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestors = deepest.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    aggregations = {
        "n_documents": F.sum,
        "n_bytes": F.sum,
        "largest": F.max,
        "lowest": F.min,
        "highest": F.max,
    }
    by_bucket = ancestors.groupBy(
        "depth", _hash_prefix(col("lowest"), col("depth")).alias("prefix")
    )
    return by_bucket.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _hash_prefix(hashed: Column, depth: Column) -> Column:
    return call_function("shiftright", hashed, HASH_BITS - depth)


def _shard_name(entry: Column) -> Column:
    return concat(lit("s"), lpad(F.bin(entry["prefix"]), entry["depth"], lit("0")))


def _byte_length(text: str) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint")
