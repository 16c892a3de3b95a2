"""Apply batches of uploads, updates and deletes to a knowledge base.

Requests are logged in the commit that applies them, and logged requests are skipped. These jobs are therefore
idempotent: rerunning one after an interruption or with overlapping input never applies a request twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from stewardlake.corpus.catalog import (
    count_chunks,
    get_documents,
    with_stored_chunk_count,
)
from stewardlake.corpus.knowledge_base import (
    CATALOG,
    INBOX,
    REQUEST_LOG,
    SCHEMAS,
    VECTORS,
    KnowledgeBase,
)
from stewardlake.corpus.validation import REQUEST_ORDER, validate_requests
from stewardlake.functions.text import null_if_empty
from stewardlake.operators.joins import get_new_rows
from stewardlake.operators.keys import first_per_key, last_non_null
from stewardlake.operators.salting import hot_keys
from stewardlake.schemas import DOCUMENT_CATALOG
from stewardlake.session import materialize, temporary_scratch
from stewardlake.sources.store import Change, append, delete, replace, upsert

REQUEST_KEY = ["request_id", "doc_id"]

# Fields that keep their current value when an update sends null or an empty string.
OPTIONAL_FIELDS = ("title", "language", "doc_type")

MISSING_FILE_ERROR = "The document's file is not among the requests"


def ingest_documents(base: KnowledgeBase, requests: DataFrame) -> DataFrame:
    """Ingest each new document's first valid upload and return the processed documents' catalog rows."""
    register_uploads(base, requests)
    return process_pending_documents(base)


def register_uploads(base: KnowledgeBase, requests: DataFrame) -> None:
    """Add new documents to the catalog as 'pending' and store their files in the inbox."""
    requests = requests.filter("request_type = 'upload'")
    with temporary_scratch(base.spark):
        uploads = _get_new_requests(base, requests)
        first_uploads = first_per_key(
            uploads.filter("reject_reason IS NULL AND NOT found"),
            ["doc_id"],
            REQUEST_ORDER,
        )
        accepted_keys = first_uploads.selectExpr(*REQUEST_KEY, "true AS is_first")
        pending = build_pending_documents(first_uploads)
        base.store.commit(
            _build_request_log_change(
                uploads.join(accepted_keys, REQUEST_KEY, "left"),
                refused=col("is_first").isNull(),
                reason="exists",
            ),
            append(CATALOG, pending.drop("is_pdf")),
            append(INBOX, with_files(pending, requests)),
        )


def process_pending_documents(base: KnowledgeBase) -> DataFrame:
    """Process the inbox documents, including any left by an interrupted run, and return their catalog rows."""
    documents = base.store.read(INBOX).join(
        base.catalog().filter("status = 'pending'"), "id", "left_semi"
    )
    with temporary_scratch(base.spark):
        base.store.commit(*base.index(documents), replace(INBOX, None))
    return base.store.read_last_written(CATALOG).select(DOCUMENT_CATALOG.names)


def update_documents(base: KnowledgeBase, requests: DataFrame) -> DataFrame:
    """Apply valid updates to existing documents in request order and return their catalog rows.

    Only each document's latest file is processed.
    """
    requests = requests.filter("request_type = 'update'")
    with temporary_scratch(base.spark):
        updates = _get_new_requests(base, requests)
        collapsed = collapse_requests(updates.filter("reject_reason IS NULL AND found"))
        revised = build_revised_documents(
            collapsed,
            base.catalog(),
            version=col("stored.version") + col("request_count"),
        )
        documents = materialize(with_files(revised, requests))
        base.store.commit(
            *base.index(documents),
            _build_request_log_change(
                updates, refused=~col("found"), reason="not_found"
            ),
        )
    return base.store.read_last_written(CATALOG).select(DOCUMENT_CATALOG.names)


def delete_documents(base: KnowledgeBase, requests: DataFrame) -> DataFrame:
    """Delete documents and all their vectors.

    Returns (doc_id, found, deleted_chunks, in_catalog, remaining_chunks); the last two are read after the commit.
    """
    deletes = _get_new_requests(base, requests.filter("request_type = 'delete'"))
    targets = deletes.select("doc_id", "found").distinct()
    chunks_before = count_chunks(base.store.read(VECTORS), "chunks_before")
    base.store.commit(
        *build_delete_changes(targets.filter("found")),
        _build_request_log_change(deletes, refused=~col("found"), reason="not_found"),
    )
    return (
        targets.join(base.catalog(), col("doc_id") == col("id"), "left")
        .join(chunks_before, "doc_id", "left")
        .join(count_chunks(base.store.read(VECTORS), "chunks_after"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "found",
            "if(found, coalesce(chunks_before, 0), 0) AS deleted_chunks",
            "id IS NOT NULL AS in_catalog",
            "coalesce(chunks_after, 0) AS remaining_chunks",
        )
    )


def retry_documents(base: KnowledgeBase, requests: DataFrame) -> DataFrame:
    """Reprocess pending and failed documents using the files from the `requests` that last modified them.

    Returns (id, outcome, version, status, chunk_count, stored_chunks), read after the commit. The outcome is
    'recovered', 'no_file', 'unreadable', or 'refused' if the model rejects a chunk. A document without a readable
    file keeps its row and vectors, and `KnowledgeBase.failures` reports the reason. Versions are unchanged.
    """
    catalog = base.store.read(CATALOG)
    retryable = catalog.filter("status IN ('pending', 'failed')").drop("error")
    files = validate_requests(requests).selectExpr(
        "doc_id AS id", "request_id", "is_pdf", "file_bytes"
    )
    join_keys = ["id", "request_id"]
    texts = base.read_files(
        materialize(retryable.join(files, join_keys).dropDuplicates(join_keys))
    )
    missing_files = retryable.join(texts, "id", "left_anti").withColumn(
        "error", lit(MISSING_FILE_ERROR)
    )
    read_failures = (
        texts.filter("error IS NOT NULL")
        .select(catalog.columns)
        .unionByName(missing_files)
    )
    base.store.commit(
        upsert(CATALOG, read_failures, "id"),
        *base.index_texts(texts.filter("error IS NULL")),
    )

    outcome_expr = """
        CASE WHEN is_readable IS NULL THEN 'no_file' WHEN NOT is_readable THEN 'unreadable'
             WHEN status = 'ingested' THEN 'recovered' ELSE 'refused' END AS outcome
    """
    retried = retryable.select("id").join(
        texts.selectExpr("id", "error IS NULL AS is_readable"), "id", "left"
    )
    results = with_stored_chunk_count(
        base.catalog().join(retried, "id"), base.vectors()
    )
    return results.selectExpr(
        "id", outcome_expr, "version", "status", "chunk_count", "stored_chunks"
    )


def build_delete_changes(documents: DataFrame) -> list[Change]:
    """Build the changes that delete the given documents, by doc_id, from the knowledge base."""
    ids = documents.selectExpr("doc_id AS id")
    return [
        delete(CATALOG, ids),
        delete(INBOX, ids),
        delete(VECTORS, documents.select("doc_id")),
    ]


def build_pending_documents(uploads: DataFrame) -> DataFrame:
    """Build the initial catalog row for each validated upload, including its request_id and is_pdf."""
    return to_pending_catalog_rows(
        uploads.selectExpr("*", "1 AS version", "requested_at AS created_at")
    )


def collapse_requests(applied_requests: DataFrame, *aggregates: Column) -> DataFrame:
    """Collapse requests into one row per document, assuming they all take effect.

    Each row holds the document's latest request, the latest non-empty value of each optional field, the time of its
    latest upload (if any) as created_at, the request_count, and any additional `aggregates` over its requests.
    """
    other_columns = [
        name
        for name in applied_requests.columns
        if name not in ("doc_id", *OPTIONAL_FIELDS)
    ]
    collapsed = applied_requests.groupBy("doc_id").agg(
        max_by(struct(*other_columns), struct(*REQUEST_ORDER)).alias("last"),
        *(
            last_non_null(null_if_empty(col(name)), REQUEST_ORDER).alias(name)
            for name in OPTIONAL_FIELDS
        ),
        F.max(when(col("request_type") == "upload", col("requested_at"))).alias(
            "created_at"
        ),
        count("*").alias("request_count"),
        *aggregates,
    )
    return collapsed.select("*", "last.*").drop("last")


def build_revised_documents(
    collapsed: DataFrame, catalog: DataFrame, version: Column
) -> DataFrame:
    """Build pending catalog rows from the output of `collapse_requests`, filling unset fields from `catalog`.

    `version` may reference the columns of `collapsed` and the `stored` struct holding the existing catalog row.
    """
    existing = catalog.selectExpr("id AS doc_id", "struct(*) AS stored")
    merged_columns = {
        name: coalesce(name, f"stored.{name}")
        for name in (*OPTIONAL_FIELDS, "created_at")
    }
    return to_pending_catalog_rows(
        collapsed.join(existing, "doc_id", "left").withColumns(
            {**merged_columns, "version": version.cast("int")}
        )
    )


def with_files(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach file_bytes from each document's request. Earlier steps omit them, so they are shuffled only once."""
    files = requests.selectExpr(
        "doc_id AS id", "request_id", "file_bytes"
    ).dropDuplicates(["id", "request_id"])
    return documents.join(files, ["id", "request_id"])


def to_pending_catalog_rows(requests: DataFrame) -> DataFrame:
    """Convert validated requests with version and created_at columns to pending catalog rows."""
    return requests.selectExpr(
        "doc_id AS id",
        "filename",
        *OPTIONAL_FIELDS,
        "version",
        "'pending' AS status",
        "0 AS chunk_count",
        "created_at",
        "requested_at AS updated_at",
        "request_id",
        "is_pdf",
    )


def _get_new_requests(base: KnowledgeBase, requests: DataFrame) -> DataFrame:
    """Validate and deduplicate unlogged requests, drop their files, and flag whether each document exists."""
    validated = validate_requests(requests).drop("file_bytes", "size_bytes").distinct()
    new_requests = get_new_rows(validated, base.store.read(REQUEST_LOG), REQUEST_KEY)
    return materialize(
        get_documents(
            new_requests, base.catalog().select("id"), hot_keys(requests, "doc_id")
        )
    )


def _build_request_log_change(
    requests: DataFrame, refused: Column, reason: str
) -> Change:
    """Build the request log append, setting reject_reason to `reason` for valid requests that match `refused`."""
    log_entries = requests.withColumn(
        "reject_reason", coalesce("reject_reason", when(refused, reason))
    )
    return append(REQUEST_LOG, log_entries.select(SCHEMAS[REQUEST_LOG].names))
