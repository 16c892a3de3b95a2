"""Knowledge-base jobs over a folder of Parquet tables. Writes go to a new subfolder of the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, raise_error, when

from stewardlake.corpus import catalog, history, maintenance
from stewardlake.corpus.embedding import Embedder
from stewardlake.corpus.extraction import chunk_texts, extract_text
from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.corpus.pdf import PageReader, read_plain_pages
from stewardlake.corpus.replay import replay_requests
from stewardlake.corpus.validation import (
    FILE_REQUEST_TYPES,
    PDF_SUFFIX,
    REQUEST_ORDER,
    TEXT_SUFFIXES,
    validate_requests,
)
from stewardlake.functions.text import file_suffix
from stewardlake.operators.keys import last_per_key
from stewardlake.operators.salting import hot_keys
from stewardlake.operators.sizing import repartition_by_key
from stewardlake.session import scratch_folder
from stewardlake.sources.document_files import read_document_files
from stewardlake.sources.store import Store, replace
from stewardlake.sources.tables import Tables


def open_knowledge_base(tables: Tables) -> KnowledgeBase:
    """Create a knowledge base initialized from the source catalog and vector tables, without modifying them."""
    knowledge_base = KnowledgeBase(
        tables.spark, scratch_folder(tables.spark, "knowledge-base")
    )
    knowledge_base.adopt(tables.path("document_catalog"), tables.path("chunk_vectors"))
    return knowledge_base


def validate_document_files(
    spark: SparkSession, folder: str, files_folder: str | None = None
) -> DataFrame:
    """Validate uploads and updates, or the files in `files_folder`, applying defaults and adding reject_reason."""
    requests = (
        read_document_files(spark, files_folder)
        if files_folder
        else _read_requests(spark, folder, *FILE_REQUEST_TYPES)
    )
    validated = validate_requests(requests)
    return validated.select(
        "request_id",
        "request_type",
        "doc_id",
        "suffix",
        "size_bytes",
        "language",
        "doc_type",
        "reject_reason",
    ).distinct()


def extract_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract cleaned text from every submitted text and Markdown file."""
    texts = extract_text(_files(spark, folder, *TEXT_SUFFIXES))
    return texts.select(
        "request_id", "doc_id", "text", length("text").alias("char_count")
    )


def extract_pdf_text(
    spark: SparkSession, folder: str, page_reader: PageReader = read_plain_pages
) -> DataFrame:
    """Extract text from every submitted PDF, with status 'extracted', or 'failed' and the reader's error."""
    texts = extract_text(_files(spark, folder, PDF_SUFFIX), page_reader)
    status_expr = "if(error IS NULL, 'extracted', 'failed') AS status"
    return texts.selectExpr(
        "request_id",
        "doc_id",
        status_expr,
        "text",
        "length(text) AS char_count",
        "error",
    )


def chunk_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Split every submitted text and Markdown file into overlapping chunks."""
    chunks = chunk_texts(extract_text(_files(spark, folder, *TEXT_SUFFIXES)))
    return chunks.select(
        "request_id",
        "chunk_index",
        "doc_id",
        "chunk_id",
        "text",
        "language",
        "doc_type",
    )


def embed_text(
    spark: SparkSession, folder: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Re-embed all stored chunks and questions, e.g. after a model change, and store the vectors."""
    tables = Tables(spark, folder)
    chunks = tables["chunk_vectors"].selectExpr(
        "'chunk' AS source", "chunk_id AS item_id", "text"
    )
    questions = (
        tables["questions"]
        .selectExpr("'question' AS source", "string(question_id)", "question")
        .distinct()
    )
    embedded = embedder.embed(
        repartition_by_key(chunks.union(questions), "item_id"), "text"
    )
    store = Store(spark, scratch_folder(spark, "embeddings"))
    rejection_error = raise_error(
        concat(lit("The model refuses "), "item_id", lit(": "), "error")
    )
    embedding = when(col("error").isNull(), col("embedding")).otherwise(rejection_error)
    store.commit(
        replace(
            "embeddings",
            embedded.select("source", "item_id", embedding.alias("embedding")),
        )
    )
    return store.read("embeddings").selectExpr(
        "source", "item_id", "array_size(embedding) AS dimensions", "embedding"
    )


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each document's latest upload that has a filename and title as pending; return the full catalog."""
    uploads = validate_requests(_read_requests(spark, folder, "upload")).filter(
        "filename IS NOT NULL AND title IS NOT NULL"
    )
    pending_documents = maintenance.build_pending_documents(
        last_per_key(uploads, ["doc_id"], REQUEST_ORDER)
    )
    return open_knowledge_base(Tables(spark, folder)).upsert_catalog(pending_documents)


def upsert_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the chunks of each document's latest non-blank text file; return the full vector store."""
    texts = extract_text(_read_file_requests(spark, folder, *TEXT_SUFFIXES)).filter(
        "text != ''"
    )
    chunks = chunk_texts(last_per_key(texts, ["doc_id"], REQUEST_ORDER))
    merged = open_knowledge_base(Tables(spark, folder)).upsert_vectors(chunks)
    return merged.vectors.select(
        "point_id", "chunk_id", "doc_id", "chunk_index", "text", "outcome"
    )


def ingest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploads of new documents and return those documents with their stored vector counts."""
    tables = Tables(spark, folder)
    knowledge_base = open_knowledge_base(tables)
    ingested = maintenance.ingest_documents(knowledge_base, tables["document_requests"])
    return catalog.with_stored_chunk_count(ingested, knowledge_base.vectors())


def update_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply update requests and return the full catalog with each document's stored vector count."""
    tables = Tables(spark, folder)
    knowledge_base = open_knowledge_base(tables)
    maintenance.update_documents(knowledge_base, tables["document_requests"])
    return catalog.with_stored_chunk_count(
        knowledge_base.catalog(), knowledge_base.vectors()
    )


def delete_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply delete requests and return a deletion summary for each requested document ID."""
    tables = Tables(spark, folder)
    return maintenance.delete_documents(
        open_knowledge_base(tables), tables["document_requests"]
    )


def retry_failed_documents(
    spark: SparkSession,
    folder: str,
    page_reader: PageReader = read_plain_pages,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Apply all requests without a PDF reader, then retry the unfinished documents using `page_reader`."""
    tables = Tables(spark, folder)
    knowledge_base = open_knowledge_base(tables)
    history.apply_requests(knowledge_base, tables["document_requests"])
    retry_knowledge_base = KnowledgeBase(
        spark, knowledge_base.store.folder.path, page_reader, embedder
    )
    return maintenance.retry_documents(
        retry_knowledge_base, tables["document_requests"]
    )


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full catalog, most recently updated first."""
    return catalog.list_documents(Tables(spark, folder)["document_catalog"])


def get_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching catalog row, if any, for each lookup request."""
    lookups = _read_requests(spark, folder, "get").select("request_id", "doc_id")
    document_catalog = Tables(spark, folder)["document_catalog"]
    return catalog.get_documents(
        lookups.distinct(), document_catalog, hot_keys(lookups, "doc_id")
    )


def apply_document_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay requests in time order and return each outcome with the resulting document version and title."""
    tables = Tables(spark, folder)
    requests = validate_requests(tables["document_requests"])
    requests = requests.select(
        *REQUEST_ORDER, "doc_id", "request_type", "title", "reject_reason"
    ).distinct()
    return replay_requests(requests, tables["document_catalog"]).selectExpr(
        "request_id",
        "doc_id",
        "request_type",
        "outcome",
        "version_after AS version",
        "title_after AS title",
    )


def audit_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Check for inconsistencies between the catalog and the vector store."""
    tables = Tables(spark, folder)
    return catalog.audit_corpus(tables["document_catalog"], tables["chunk_vectors"])


def _read_requests(spark: SparkSession, folder: str, *request_types: str) -> DataFrame:
    return Tables(spark, folder)["document_requests"].filter(
        col("request_type").isin(*request_types)
    )


def _read_file_requests(spark: SparkSession, folder: str, *suffixes: str) -> DataFrame:
    """Read uploads and updates that include a file with one of the given suffixes, without validating them."""
    suffix = file_suffix(col("filename"))
    files = _read_requests(spark, folder, *FILE_REQUEST_TYPES).filter(
        col("file_bytes").isNotNull() & suffix.isin(*suffixes)
    )
    return files.withColumn("is_pdf", suffix == PDF_SUFFIX)


def _files(spark: SparkSession, folder: str, *suffixes: str) -> DataFrame:
    return _read_file_requests(spark, folder, *suffixes).dropDuplicates(["request_id"])
