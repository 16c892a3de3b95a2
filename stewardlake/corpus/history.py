"""Apply mixed uploads, updates and deletes in event-time order, regardless of arrival order.

A late-arriving request can change the effect of later ones: an update may turn out to follow a delete. Documents
affected by a batch are therefore replayed from their full history, and only each document's latest file is processed.
After the first batch, all requests to the knowledge base must go through this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from stewardlake.corpus.knowledge_base import REQUEST_LOG, SCHEMAS, KnowledgeBase
from stewardlake.corpus.maintenance import (
    REQUEST_KEY,
    collapse_requests,
    build_delete_changes,
    build_revised_documents,
    with_files,
)
from stewardlake.corpus.replay import replay_requests
from stewardlake.corpus.validation import validate_requests
from stewardlake.session import materialize, temporary_scratch
from stewardlake.sources.store import Change, Step, append, replace

# The catalog snapshot taken before the first batch, and every valid upload, update and delete since, with its file.
STARTING_CATALOG = "starting_catalog"
REQUEST_HISTORY = "request_history"


def apply_requests(base: KnowledgeBase, requests: DataFrame) -> None:
    """Apply a batch of mixed requests in a single commit, skipping those already applied."""
    validated = initialize_history(base, requests)
    with temporary_scratch(base.spark):
        base.store.commit(*replayed_changes(base, validated))


def initialize_history(base: KnowledgeBase, requests: DataFrame) -> DataFrame:
    """Initialize the history tables if needed and return the validated requests for `replayed_changes`."""
    validated = validate_requests(requests).drop("suffix", "size_bytes")
    base.store.create({REQUEST_HISTORY: validated.schema})
    base.store.commit(
        replace(STARTING_CATALOG, base.catalog()), step=Step(STARTING_CATALOG)
    )
    return validated


def replayed_changes(base: KnowledgeBase, batch: DataFrame) -> list[Change]:
    """Build the changes that apply a batch of validated requests."""
    store = base.store
    logged_requests = store.read(REQUEST_LOG, batch.select(REQUEST_KEY))
    new_requests = materialize(
        batch.dropDuplicates(REQUEST_KEY).join(
            logged_requests, REQUEST_KEY, "left_anti"
        )
    )
    new_writes = new_requests.filter("reject_reason IS NULL AND request_type != 'get'")
    prior_writes = store.read(REQUEST_HISTORY, new_writes.select("doc_id"))
    history = prior_writes.withColumn("is_new", lit(False)).unionByName(
        new_writes.withColumn("is_new", lit(True))
    )
    snapshot = store.read(STARTING_CATALOG, new_writes.selectExpr("doc_id AS id"))

    applied = replay_requests(history.drop("file_bytes"), snapshot).filter(
        "outcome IN ('created', 'updated', 'deleted')"
    )
    # Skip documents that the new requests leave unchanged, to avoid re-embedding them.
    collapsed = materialize(
        collapse_requests(applied, bool_or("is_new").alias("is_changed")).filter(
            "is_changed"
        )
    )
    upserts = collapsed.filter("request_type != 'delete'")
    latest_files = prior_writes.unionByName(new_writes).join(
        upserts, REQUEST_KEY, "left_semi"
    )
    documents = with_files(
        build_revised_documents(upserts, snapshot, col("version_after")), latest_files
    )
    return [
        append(REQUEST_LOG, new_requests.select(SCHEMAS[REQUEST_LOG].names)),
        append(REQUEST_HISTORY, new_writes),
        *build_delete_changes(collapsed.filter("request_type = 'delete'")),
        *base.index(materialize(documents)),
    ]
