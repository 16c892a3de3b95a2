"""Test streaming correctness with out-of-order micro-batches and restarts before and after a commit."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from stewardlake.assistant.answers import REJECTED_QUESTIONS
from stewardlake.assistant.sql import CHECKED_QUESTIONS, SCORE_CONFIDENCE
from stewardlake.assistant.vector_index import VectorIndex
from stewardlake.corpus.catalog import with_stored_chunk_count
from stewardlake.corpus.knowledge_base import VECTORS, KnowledgeBase
from stewardlake.corpus.queries import open_knowledge_base
from stewardlake.corpus.sql import APPLY_DOCUMENT_REQUESTS
from stewardlake.session import RECOMMENDED_SETTINGS, shared_folder
from stewardlake.sources.filesystem import Folder
from stewardlake.sources.landing import Landing
from stewardlake.sources.tables import Tables
from stewardlake.streaming import documents, pages, questions, treatments
from stewardlake.streaming.runtime import read_file_stream
from stewardlake.warehouse.schema import FACT, QUARANTINE
from stewardlake.warehouse.sql import STAGED_ROWS
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    read_records,
    run_duckdb_query,
    stopping_before_commit,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables(spark, awkward_folder)


@pytest.fixture
def arrivals(spark, awkward_folder, tmp_path):
    def create_shuffled_stream(table, batches=3):
        rows = read_records(awkward_folder, table)
        random.Random(table).shuffle(rows)
        for batch in range(batches):
            write_table(
                tmp_path / table / f"{batch}.parquet", table, rows[batch::batches]
            )
        return read_file_stream(spark, str(tmp_path / table), table, files_per_batch=1)

    return create_shuffled_stream


def run_with_restarts(stream):
    """Run the stream, failing once after the first batch commits (Spark replays it) and once before the second does."""
    original_commit = stream.store.commit

    def commit_then_fail(*changes, step):
        original_commit(*changes, step=step)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(stream.store, "commit", commit_then_fail)
        stream.catch_up()
    with stopping_before_commit(lambda path: True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream.catch_up()
    return stream.catch_up()


def test_fact_table_keeps_latest_valid_export_per_treatment(
    tables, arrivals, store, either_plan
):
    landing = Landing.from_tables(tables)
    run_with_restarts(
        treatments.fact_stream(
            arrivals("treatments"), landing, tables["code_lists"], store
        )
    )
    staged_rows = run_duckdb_query(
        tables.folder,
        f"SELECT DISTINCT * FROM ({STAGED_ROWS[FACT]}) ORDER BY exported_at",
    )
    rejected = [
        (row["treatment_id"], row["exported_at"], row["reject_reason"])
        for row in staged_rows
        if row["reject_reason"]
    ]
    latest_by_id = {
        row["treatment_id"]: row for row in staged_rows if not row.pop("reject_reason")
    }
    assert_same_rows(store.read(FACT), list(latest_by_id.values()))
    assert collect_sorted_tuples(
        store.read(QUARANTINE), "treatment_id", "exported_at", "reject_reason"
    ) == sorted(rejected)


def compute_weekly_counts(folder):
    exports = {
        (row["id"], row["exported_at"]): row["atc5_code"]
        for row in read_records(folder, "treatments")
    }
    weekly_counts = Counter(
        (exported_at.date() - timedelta(exported_at.weekday()), atc5_code[:3])
        for (_, exported_at), atc5_code in exports.items()
        if atc5_code is not None
    )
    return sorted((*key, count) for key, count in weekly_counts.items())


def test_weekly_counts_ignore_duplicate_rows(tables, arrivals, store):
    run_with_restarts(treatments.drug_class_stream(arrivals("treatments"), store))
    assert collect_sorted_tuples(
        store.read(treatments.WEEKLY_DRUG_CLASSES)
    ) == compute_weekly_counts(tables.folder)


def test_micro_batches_leave_no_files_in_shared_folder(spark, arrivals, store):
    shared_dir = Folder(spark, shared_folder(spark))
    entries_before = shared_dir.names(".")
    pages.page_change_stream(arrivals("site_pages", batches=2), store).catch_up()
    assert shared_dir.names(".") == entries_before


def test_long_running_stream_with_rocksdb_state_store(
    tables, arrivals, store, configure
):
    configure(
        {
            name: value
            for name, value in RECOMMENDED_SETTINGS.items()
            if "stateStore.providerClass" in name
        }
    )
    query = treatments.drug_class_stream(arrivals("treatments"), store).keep_current(
        "0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        store.read(treatments.WEEKLY_DRUG_CLASSES)
    ) == compute_weekly_counts(tables.folder)


def test_unit_prevalence_is_independent_of_arrival_order(tables, arrivals, store):
    run_with_restarts(
        treatments.unit_prevalence_stream(
            arrivals("outpatients"), arrivals("treatments", 4), store
        )
    )
    treated = {
        row["outpatient_id"] for row in read_records(tables.folder, "treatments")
    }
    units = {}
    for row in read_records(tables.folder, "outpatients"):
        units.setdefault(row["unit_registration_id"], set()).add(row["id"])
    del units[None]
    expected = [
        (unit, len(ids), len(ids & treated), len(ids & treated) / len(ids))
        for unit, ids in units.items()
    ]
    assert collect_sorted_tuples(store.read(treatments.UNIT_PREVALENCE)) == sorted(
        expected
    )


def test_late_requests_are_applied_in_event_time_order(tables, arrivals):
    kb = open_knowledge_base(tables)
    run_with_restarts(documents.document_stream(arrivals("document_requests"), kb))
    expected = brute_force.replay_requests(tables.folder, "upload", "update", "delete")
    assert_same_rows(with_stored_chunk_count(kb.catalog(), kb.vectors()), expected)
    rejected_sql = (
        f"SELECT request_id FROM ({APPLY_DOCUMENT_REQUESTS}) WHERE outcome = 'rejected'"
    )
    assert_same_rows(
        kb.rejected_requests().select("request_id"),
        run_duckdb_query(tables.folder, rejected_sql),
    )


def test_noop_request_writes_no_embeddings(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path / "base"))
    upload = {
        "request_type": "upload",
        "doc_id": "a",
        "filename": "a.txt",
        "title": "Title",
        "file_bytes": b"text",
    }
    embedding_counts = []
    for day in (1, 2):
        request = upload | {"request_id": day, "requested_at": datetime(2026, 4, day)}
        write_table(tmp_path / "in" / f"{day}.parquet", "document_requests", [request])
        documents.document_stream(
            read_file_stream(spark, str(tmp_path / "in"), "document_requests"), kb
        ).catch_up()
        embedding_counts.append(kb.store.read_last_written(VECTORS).count())
    assert embedding_counts == [1, 0] and collect_sorted_tuples(
        kb.vectors(), "text"
    ) == [("text",)]


def test_low_confidence_questions_are_escalated_exactly_once(tables, arrivals, store):
    run_with_restarts(
        questions.escalation_stream(
            arrivals("questions"), tables["chunk_vectors"], store
        )
    )
    escalations_df = store.read(questions.ESCALATIONS).select(
        "question_id", "best_score", "escalation_reason"
    )
    escalations_sql = f"SELECT question_id, best_score, escalation_reason FROM ({SCORE_CONFIDENCE}) WHERE escalate"
    assert_same_rows(escalations_df, run_duckdb_query(tables.folder, escalations_sql))
    rejected_df = store.read(REJECTED_QUESTIONS).select("question_id", "reject_reason")
    rejected_sql = f"SELECT question_id, reject_reason FROM ({CHECKED_QUESTIONS}) WHERE reject_reason IS NOT NULL"
    assert_same_rows(rejected_df, run_duckdb_query(tables.folder, rejected_sql))


def test_vector_index_misses_no_escalations(spark, tables, arrivals, store, tmp_path):
    index = VectorIndex(spark, str(tmp_path / "index"))
    chunks_df = tables["chunk_vectors"]
    index.build(chunks_df)
    questions.escalation_stream(
        arrivals("questions", batches=1), chunks_df, store, index=index
    ).catch_up()
    expected = {
        (row["question_id"],)
        for row in run_duckdb_query(tables.folder, SCORE_CONFIDENCE)
        if row["escalate"]
    }
    assert expected <= set(
        collect_sorted_tuples(store.read(questions.ESCALATIONS), "question_id")
    )


def test_daily_question_counts(tables, arrivals, store):
    run_with_restarts(questions.question_monitor_stream(arrivals("questions"), store))
    daily_counts = {}
    for row in run_duckdb_query(tables.folder, CHECKED_QUESTIONS):
        is_declined = (
            "i don't have enough information" in (row["logged_reply"] or "").lower()
        )
        status = (
            "invalid"
            if row["reject_reason"]
            else "declined" if is_declined else "answered"
        )
        daily_counts.setdefault((row["asked_at"].date(), row["language"]), Counter())[
            status
        ] += 1
    expected = [
        (*key, counts.total(), counts["invalid"], counts["declined"])
        for key, counts in daily_counts.items()
    ]
    assert collect_sorted_tuples(store.read(questions.DAILY_QUESTIONS)) == sorted(
        expected
    )


def test_page_changes_use_fetch_order_not_arrival_order(
    tables, arrivals, store, either_plan
):
    run_with_restarts(pages.page_change_stream(arrivals("site_pages"), store))
    fetches_by_page = {}
    for row in read_records(tables.folder, "site_pages"):
        if row["body"] is not None:
            fetch = (row["fetched_at"], row["fetch_id"], row["body"])
            fetches_by_page.setdefault((row["base_url"], row["url"]), set()).add(fetch)
    expected = []
    for page_key, fetches in fetches_by_page.items():
        first_fetch_per_version = [
            next(group)
            for _, group in groupby(sorted(fetches), key=lambda fetch: fetch[2])
        ]
        change_count = len(first_fetch_per_version) - 1
        content_since = first_fetch_per_version[-1][0]
        expected.append(
            (*page_key, len(fetches), change_count, max(fetches)[1], content_since)
        )
    assert collect_sorted_tuples(store.read(pages.PAGE_CHANGES)) == sorted(expected)


def test_stream_uses_rocksdb_regardless_of_session_config(
    spark, arrivals, store, tmp_path
):
    questions.question_monitor_stream(
        arrivals("questions", batches=1), store
    ).catch_up()
    assert list((tmp_path / "store").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
