"""Query and audit the document catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit, when

from stewardlake.operators.ordering import number_rows
from stewardlake.operators.salting import HotKeys, salted_join


def list_documents(catalog: DataFrame) -> DataFrame:
    """Return all documents with their list_position (most recently updated first) and the `total` count."""
    return number_rows(
        catalog, [desc("updated_at"), "id"], "list_position", total="total"
    )


def get_documents(
    requests: DataFrame, catalog: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join requests to the catalog on doc_id and add a `found` flag; unmatched rows get null catalog columns.

    `hot_keys` optionally supplies precomputed ids of frequently requested documents.
    """
    metadata_columns = [name for name in catalog.columns if name != "id"]
    catalog_lookup = catalog.select(
        col("id").alias("doc_id"), lit(True).alias("found"), *metadata_columns
    )
    joined = salted_join(
        requests, catalog_lookup, "doc_id", "left", hot=hot_keys, row_id="request_id"
    )
    return joined.select(
        *requests.columns, col("found").isNotNull().alias("found"), *metadata_columns
    )


def count_chunks(vectors: DataFrame, count_column: str) -> DataFrame:
    """Return the number of vectors per doc_id in `count_column`."""
    return vectors.groupBy("doc_id").agg(count("*").alias(count_column))


def with_stored_chunk_count(catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add stored_chunks, the actual number of stored vectors, to each catalog row."""
    counts = count_chunks(vectors, "stored_chunks").withColumnRenamed("doc_id", "id")
    return catalog.join(counts, "id", "left").fillna({"stored_chunks": 0})


def audit_corpus(catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """Reconcile the catalog with the vector table.

    Returns a `finding` for each document id in either table: orphan, unfinished, count_mismatch, index_gap or ok.
    """
    chunk_stats = vectors.groupBy("doc_id").agg(
        count("*").alias("stored_chunks"),
        expr(
            "count(DISTINCT chunk_index) = count(*) AND min(chunk_index) = 0 AND max(chunk_index) = count(*) - 1"
        ).alias("is_complete"),
    )
    finding = (
        when(col("status").isNull(), "orphan")
        .when(col("status") != "ingested", "unfinished")
        .when(col("stored_chunks") != col("chunk_count"), "count_mismatch")
        .when(~col("is_complete"), "index_gap")
        .otherwise("ok")
    )
    return (
        catalog.selectExpr("id AS doc_id", "status", "chunk_count")
        .join(chunk_stats, "doc_id", "full")
        .fillna({"stored_chunks": 0})
        .select(
            "doc_id", "status", "chunk_count", "stored_chunks", finding.alias("finding")
        )
    )
