"""Tests for knowledge base maintenance, including failure isolation and idempotent restarts."""

from datetime import datetime

import numpy as np
import pytest

from stewardlake.corpus import queries
from stewardlake.corpus.catalog import audit_corpus
from stewardlake.corpus.embedding import Embedder, hashed_words
from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.corpus.maintenance import (
    delete_documents,
    ingest_documents,
    register_uploads,
    retry_documents,
    update_documents,
)
from stewardlake.corpus.pdf import read_plain_pages
from tests import brute_force
from tests.support import (
    Stopped,
    create_df,
    read_records,
    records,
    stopping_before_commit,
    collect_sorted_tuples,
    write_tables,
)

THREE_CHUNK_CONTENT = b"x" * 1000


def pdf(*pages: bytes) -> bytes:
    """Build a minimal synthetic PDF with its objects stored in reverse page order."""
    page = b"%d 0 obj\n<< /Type /Page /Contents %d 0 R >>\nendobj\n"
    stream = b"%d 0 obj\n<< /Length 0 >>\nstream\nBT /F1 6 Tf 9 TL 20 800 Td %b ET\nendstream\nendobj\n"
    objects = [
        page % (100 + n, 200 + n) + stream % (200 + n, content)
        for n, content in enumerate(pages)
    ]
    page_refs = b" ".join(b"%d 0 R" % (100 + n) for n in range(len(pages)))
    return (
        b"%PDF-1.4\n1 0 obj\n<< /Kids ["
        + page_refs
        + b"] >>\nendobj\n"
        + b"".join(reversed(objects))
        + b"%%EOF\n"
    )


def timing_out(texts):
    raise TimeoutError("the model is slow")


def make_request(
    request_id, request_type, doc_id, file_bytes=THREE_CHUNK_CONTENT, **overrides
):
    requested_at = datetime(2026, 4, 1, request_id)
    request = {
        "request_id": request_id,
        "requested_at": requested_at,
        "request_type": request_type,
        "doc_id": doc_id,
    }
    return (
        request
        | {"filename": "a.txt", "title": "Title", "file_bytes": file_bytes}
        | overrides
    )


@pytest.fixture
def requests(spark):
    return lambda *rows: create_df(spark, "document_requests", rows)


@pytest.fixture
def base(spark, tmp_path):
    def stub_model(texts):
        if any("poison" in text for text in texts):
            raise ValueError("refused")
        return [[len(text), 1] for text in texts]

    return KnowledgeBase(
        spark,
        str(tmp_path),
        read_plain_pages,
        Embedder(stub_model, 2, refusals=(ValueError,)),
    )


def test_ingest_isolates_document_failures(base, requests):
    uploads = requests(
        make_request(1, "upload", "text"),
        make_request(2, "upload", "text", b"too late"),
        make_request(3, "upload", "blank", b" \n"),
        make_request(
            4,
            "upload",
            "pdf",
            pdf(b"(one) Tj T*", b"(two) Tj T*"),
            filename="a.PDF",
            language="fr",
        ),
        make_request(
            5, "upload", "cut off", pdf(b"(one) Tj T*")[:-9], filename="b.pdf"
        ),
        make_request(6, "upload", "unembeddable", THREE_CHUNK_CONTENT + b" poison"),
        make_request(7, "upload", "unsupported", filename="a.docx"),
    )
    assert collect_sorted_tuples(
        ingest_documents(base, uploads), "id", "status", "chunk_count"
    ) == [
        ("blank", "ingested", 0),
        ("cut off", "failed", 0),
        ("pdf", "ingested", 1),
        ("text", "ingested", 3),
        ("unembeddable", "failed", 0),
    ]
    other_vectors = (
        base.vectors()
        .filter("doc_id != 'text'")
        .select("filename", "text", "language", "doc_type", "embedding")
    )
    assert collect_sorted_tuples(other_vectors) == [
        ("a.PDF", "one\n\ntwo", "fr", "other", [8, 1])
    ]
    assert collect_sorted_tuples(
        base.rejected_requests(), "request_id", "reject_reason"
    ) == [(2, "exists"), (7, "bad_suffix")]
    assert collect_sorted_tuples(base.failures(), "error") == [
        ("ValueError: Not a complete PDF file",),
        ("ValueError: refused",),
    ]

    assert ingest_documents(base, uploads).isEmpty()
    assert (
        base.catalog().count(),
        base.vectors().count(),
        base.rejected_requests().count(),
    ) == (5, 4, 2)


def test_restart_ingests_only_documents_still_pending(base, requests):
    uploads = requests(
        make_request(1, "upload", "waiting"),
        make_request(2, "upload", "deleted"),
        make_request(3, "upload", "updated"),
    )
    register_uploads(base, uploads)
    assert set(collect_sorted_tuples(base.catalog(), "status")) == {("pending",)}
    delete_documents(base, requests(make_request(4, "delete", "deleted")))
    update_documents(base, requests(make_request(5, "update", "updated", b"short")))

    assert collect_sorted_tuples(ingest_documents(base, uploads), "id") == [
        ("waiting",)
    ]
    audit = audit_corpus(base.catalog(), base.vectors())
    assert collect_sorted_tuples(audit, "doc_id", "stored_chunks", "finding") == [
        ("updated", 1, "ok"),
        ("waiting", 3, "ok"),
    ]


def test_model_outage_fails_job_and_leaves_documents_pending(spark, base, requests):
    def unreachable_model(texts):
        raise ConnectionRefusedError("the model is down")

    failing_base = KnowledgeBase(
        spark, base.store.folder.path, embedder=Embedder(unreachable_model)
    )
    uploads = requests(make_request(1, "upload", "a"))
    with pytest.raises(Exception, match="the model is down"):
        ingest_documents(failing_base, uploads)
    assert collect_sorted_tuples(base.catalog(), "status") == [("pending",)]
    assert collect_sorted_tuples(
        ingest_documents(base, uploads), "status", "chunk_count"
    ) == [("ingested", 3)]


def test_update_timeout_preserves_existing_vectors_until_rerun(spark, base, requests):
    ingest_documents(base, requests(make_request(1, "upload", "a")))
    update = requests(make_request(2, "update", "a", b"short"))
    with pytest.raises(Exception, match="the model is slow"):
        update_documents(
            KnowledgeBase(spark, base.store.folder.path, embedder=Embedder(timing_out)),
            update,
        )
    assert base.vectors().count() == 3
    assert collect_sorted_tuples(
        update_documents(base, update), "version", "status", "chunk_count"
    ) == [(2, "ingested", 1)]


def test_retry_recovers_failed_documents_when_reader_and_model_are_available(
    spark, base, requests
):
    files = {
        "readable": pdf(b"(one) Tj T*"),
        "cut off": b"%PDF-",
        "lost": pdf(),
        "refused": pdf(b"(poison) Tj T*"),
    }
    uploads = requests(
        *(
            make_request(n, "upload", name, files[name], filename="a.pdf")
            for n, name in enumerate(files)
        )
    )
    ingest_documents(KnowledgeBase(spark, base.store.folder.path), uploads)
    available_uploads = uploads.filter("doc_id != 'lost'")
    with pytest.raises(Exception, match="the model is slow"):
        retry_documents(
            KnowledgeBase(
                spark, base.store.folder.path, read_plain_pages, Embedder(timing_out)
            ),
            available_uploads,
        )
    assert collect_sorted_tuples(retry_documents(base, available_uploads)) == [
        ("cut off", "unreadable", 1, "failed", 0, 0),
        ("lost", "no_file", 1, "failed", 0, 0),
        ("readable", "recovered", 1, "ingested", 1, 1),
        ("refused", "refused", 1, "failed", 0, 0),
    ]
    assert (
        dict(collect_sorted_tuples(base.failures()))["cut off"]
        == "ValueError: Not a complete PDF file"
    )


def test_retries_all_sample_documents_not_yet_ingested(spark, sample_folder):
    before = {
        row["id"]: row
        for row in brute_force.replay_requests(
            sample_folder, "upload", "update", "delete"
        )
    }
    retried = records(queries.retry_failed_documents(spark, sample_folder))
    assert sorted(row["id"] for row in retried) == sorted(
        key for key in before if before[key]["status"] != "ingested"
    )
    assert {row["outcome"] for row in retried} >= {"recovered", "no_file"}
    for row in retried:
        recovered = {
            "status": "ingested",
            "chunk_count": row["stored_chunks"],
            "stored_chunks": row["chunk_count"],
        }
        expected = before[row["id"]] | (
            recovered if row.pop("outcome") == "recovered" else {}
        )
        assert row == {name: expected[name] for name in row}


def test_update_validates_requests_and_is_idempotent(base, requests):
    ingest_documents(
        base,
        requests(
            make_request(1, "upload", "a", language="fr"),
            make_request(2, "upload", "b"),
        ),
    )
    updates = requests(
        *[make_request(3, "update", "a", b"short", title="", doc_type="faq")] * 2,
        make_request(4, "update", "b", b"short", filename="b.exe"),
        make_request(5, "update", "unknown"),
    )
    with stopping_before_commit(lambda path: True), pytest.raises(Stopped):
        update_documents(base, updates)
    assert base.vectors().count() == 6
    for _ in range(2):
        update_documents(base, updates)

    assert collect_sorted_tuples(
        base.catalog(), "id", "version", "title", "language", "doc_type", "chunk_count"
    ) == [
        ("a", 2, "Title", "fr", "faq", 1),
        ("b", 1, "Title", "en", "other", 3),
    ]
    assert collect_sorted_tuples(
        base.vectors().filter("doc_id = 'a'"), "text", "language", "doc_type"
    ) == [("short", "fr", "faq")]
    assert collect_sorted_tuples(
        base.rejected_requests(), "request_id", "reject_reason"
    ) == [(4, "bad_suffix"), (5, "not_found")]


def test_delete_removes_all_chunks_of_large_document(spark, base, requests, tmp_path):
    create_df(spark, "document_catalog", [{"id": "big"}]).write.parquet(
        str(tmp_path / "given_catalog")
    )
    chunks = spark.range(30_002).selectExpr(
        "string(id) AS chunk_id", "if(id < 30000, 'big', NULL) AS doc_id"
    )
    chunks.write.parquet(str(tmp_path / "given_vectors"))
    base.adopt(str(tmp_path / "given_catalog"), str(tmp_path / "given_vectors"))
    assert collect_sorted_tuples(
        delete_documents(base, requests(make_request(1, "delete", "big")))
    ) == [("big", True, 30_000, False, 0)]
    assert (
        base.vectors().count(),
        spark.read.parquet(str(tmp_path / "given_vectors")).count(),
    ) == (2, 30_002)


def test_vector_upsert_is_atomic(spark, base):
    def make_chunks(*texts):
        rows = [
            {"chunk_id": f"doc1::chunk::{n}", "text": text}
            for n, text in enumerate(texts)
        ]
        return create_df(spark, "chunk_vectors", rows)

    base.upsert_vectors(make_chunks("old"))
    with pytest.raises(RuntimeError, match="refused"):
        base.upsert_vectors(make_chunks("lost", "poison"))
    assert collect_sorted_tuples(base.vectors(), "point_id", "text") == [
        ("74d62b33-d6e4-5687-be0c-a9b4e412b45e", "old")
    ]
    upserted = base.upsert_vectors(make_chunks("new", "more"))
    assert upserted.point_count == 2
    assert collect_sorted_tuples(upserted.vectors, "text", "outcome") == [
        ("more", "inserted"),
        ("new", "replaced"),
    ]


def test_extract_pdf_text(spark, tmp_path):
    files = [pdf(b"( a) Tj T* (b) Tj T*", b"", b"(e ) Tj T*"), pdf(), b"not a PDF"]
    uploads = [
        make_request(number, "upload", "d", content, filename="a.pdf")
        for number, content in enumerate(files)
    ]
    folder = write_tables(
        tmp_path,
        document_requests=[*uploads, uploads[0], make_request(9, "upload", "d")],
    )
    assert collect_sorted_tuples(
        queries.extract_pdf_text(spark, folder, read_plain_pages),
        "request_id",
        "status",
        "text",
    ) == [
        (0, "extracted", "a\nb\n\n\n\ne"),
        (1, "extracted", ""),
        (2, "failed", None),
    ]


@pytest.mark.parametrize(
    "page",
    [
        b"(5 mg (not 50) daily) Tj T*",
        b"<4869> Tj T*",
        rb"(\351) Tj T*",
        b"[(a) 5 (b)] TJ",
    ],
)
def test_read_plain_pages_rejects_unsupported_content(page):
    with pytest.raises(ValueError, match="needs a full page reader"):
        read_plain_pages(pdf(b"(fine) Tj T*", page))


@pytest.mark.parametrize("refusals", [(), (TimeoutError,)])
def test_embed_text_raises_instead_of_omitting_embeddings(
    spark, awkward_folder, refusals
):
    with pytest.raises(Exception, match="the model is slow"):
        queries.embed_text(
            spark, awkward_folder, Embedder(timing_out, refusals=refusals)
        )


def test_embedding_depends_only_on_input_text(spark, awkward_folder):
    texts = {
        ("chunk", row["chunk_id"]): row["text"]
        for row in read_records(awkward_folder, "chunk_vectors")
    }
    for row in read_records(awkward_folder, "questions"):
        texts["question", str(row["question_id"])] = row["question"]
    embedded = records(queries.embed_text(spark, awkward_folder))
    assert len(embedded) == len(texts)
    for row in embedded:
        text = texts[row["source"], row["item_id"]]
        expected = (768, hashed_words([text])[0].tolist()) if text else (None, None)
        assert (row["dimensions"], row["embedding"]) == expected


def test_offline_embeddings_are_distinct_and_reflect_word_overlap():
    vectors = hashed_words(
        ["Dose per ward.", "ward per dose", "submit the form", " ", "?"]
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([1] * 5)
    assert abs(vectors[0] @ vectors[2]) < 0.3 < 0.9 < vectors[0] @ vectors[1] < 0.99


def test_embedder_limits_batch_size_and_validates_output(spark):
    texts = spark.range(10, numPartitions=1).selectExpr("string(id) AS text")
    sizes = Embedder(
        lambda batch: [[len(batch)]] * len(batch), dimensions=1, batch_size=4
    ).embed(texts, "text")
    assert collect_sorted_tuples(sizes, "embedding") == [([2],)] * 2 + [([4],)] * 8
    with pytest.raises(Exception, match="768 finite numbers"):
        Embedder(lambda batch: [[1.0]] * len(batch)).embed(texts, "text").first()
