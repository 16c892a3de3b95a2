"""Knowledge base storage. The catalog and vectors are updated in the same commits, so they stay consistent."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from stewardlake.corpus.embedding import Embedder
from stewardlake.corpus.extraction import chunk_texts, extract_text
from stewardlake.corpus.pdf import PageReader
from stewardlake.functions.identifiers import uuid5
from stewardlake.functions.splitting import Splitter
from stewardlake.operators.sizing import repartition_by_key
from stewardlake.schemas import (
    BOOLEAN,
    BYTES,
    CHUNK_VECTORS,
    DOCUMENT_CATALOG,
    LONG,
    TEXT,
    TIME,
    extend_schema,
    struct,
)
from stewardlake.session import materialize
from stewardlake.sources.formats import PARQUET
from stewardlake.sources.store import Change, Step, Store, append, delete, upsert

log = logging.getLogger(__name__)

CATALOG = "catalog"
VECTORS = "vectors"
INBOX = "inbox"
REQUEST_LOG = "request_log"

SCHEMAS = {
    # `error` is the document's failure reason; `request_id` identifies the request that supplied its file.
    CATALOG: extend_schema(DOCUMENT_CATALOG, error=TEXT, request_id=LONG),
    VECTORS: extend_schema(CHUNK_VECTORS, point_id=TEXT),
    # The files of documents that are registered but not yet processed.
    INBOX: extend_schema(
        DOCUMENT_CATALOG, request_id=LONG, is_pdf=BOOLEAN, file_bytes=BYTES
    ),
    # Every processed request, with the reason if it was rejected.
    REQUEST_LOG: struct(
        request_id=LONG,
        doc_id=TEXT,
        requested_at=TIME,
        request_type=TEXT,
        reject_reason=TEXT,
    ),
}


class Upserted(NamedTuple):
    """The result of an upsert: the full vector table with each row's `outcome`, and the number of points written."""

    vectors: DataFrame
    point_count: int


class KnowledgeBase:
    """A knowledge base's tables, plus the page reader, splitter and embedder used to index its files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        page_reader: PageReader | None = None,
        embedder: Embedder = Embedder(),
        splitter: Splitter = Splitter(),
    ) -> None:
        self.spark = spark
        self.page_reader = page_reader
        self.embedder = embedder
        self.splitter = splitter
        self.store = Store(spark, path)
        self.store.create(SCHEMAS)
        # Schema evolution: add a null `request_id` column to catalogs that predate it.
        if self.store.columns(CATALOG) != SCHEMAS[CATALOG].names:
            self.store.commit(append(CATALOG, None, SCHEMAS[CATALOG].toNullable()))

    def adopt(self, catalog_path: str, vectors_path: str) -> None:
        """Bootstrap from existing Parquet catalog and vector tables, which are read in place and never modified."""
        self.store.commit(
            append(CATALOG, catalog_path),
            append(VECTORS, vectors_path),
            step=Step("adoption"),
        )

    def catalog(self) -> DataFrame:
        """Return the catalog, with one row per document."""
        return self.store.read(CATALOG).select(DOCUMENT_CATALOG.names)

    def vectors(self) -> DataFrame:
        """Return one row per chunk, with a point_id derived from its chunk_id."""
        return self.store.read(VECTORS).withColumn(
            "point_id", coalesce("point_id", uuid5(col("chunk_id")))
        )

    def failures(self) -> DataFrame:
        """Return (id, error) for documents whose file could not be read or embedded."""
        return (
            self.store.read(CATALOG).filter("error IS NOT NULL").select("id", "error")
        )

    def rejected_requests(self) -> DataFrame:
        """Return the rejected requests with their reject_reason."""
        return self.store.read(REQUEST_LOG).filter("reject_reason IS NOT NULL")

    def upsert_catalog(self, documents: DataFrame) -> DataFrame:
        """Upsert full rows, one per id, and return the catalog with each row's `outcome`."""
        before = self.catalog()
        self.store.commit(
            upsert(CATALOG, documents.select(DOCUMENT_CATALOG.names), "id")
        )
        return _with_outcome(
            self.catalog(), before, self.store.read_last_written(CATALOG), "id"
        )

    def upsert_vectors(self, chunks: DataFrame) -> Upserted:
        """Embed chunks, one per chunk_id, and upsert their points atomically, leaving other points unchanged."""
        before = self.store.read(VECTORS)
        path, staged_vectors = self._stage_vectors(chunks)
        point_count, error = staged_vectors.selectExpr("count(*)", "max(error)").first()
        if error:
            raise RuntimeError(f"A chunk could not be embedded: {error}")
        self.store.commit(upsert(VECTORS, path, "chunk_id"))
        log.info("Upserted %d points", point_count)
        return Upserted(
            _with_outcome(self.vectors(), before, staged_vectors, "chunk_id"),
            point_count,
        )

    def index(self, documents: DataFrame) -> list[Change]:
        """Extract, chunk and embed materialized rows with the inbox schema, and return the changes to commit.

        The changes replace all of a document's vectors and set its status and chunk_count. A document whose file is
        unreadable or rejected is marked 'failed' with no vectors and does not block the others. A model outage raises.
        """
        return self.index_texts(self.read_files(documents))

    def read_files(self, documents: DataFrame) -> DataFrame:
        """Replace file_bytes in materialized rows with `text` or an `error`. Each PDF is parsed only once."""
        texts = extract_text(documents, self.page_reader)
        return texts if self.page_reader is None else materialize(texts)

    def index_texts(self, texts: DataFrame) -> list[Change]:
        """Chunk and embed the output of `read_files`, and return the changes to commit. See `index`."""
        payload = texts.filter("error IS NULL").selectExpr(
            "id AS doc_id", "filename", "language", "doc_type", "text"
        )
        path, vectors = self._stage_vectors(chunk_texts(payload, self.splitter))

        chunk_stats = vectors.groupBy(col("doc_id").alias("id")).agg(
            count("*").alias("chunks"), F.max("error").alias("model_error")
        )
        catalog_updates = (
            texts.join(chunk_stats, "id", "left")
            .withColumn("error", coalesce("error", "model_error"))
            .withColumn("status", expr("if(error IS NULL, 'ingested', 'failed')"))
            .withColumn(
                "chunk_count", expr("if(error IS NULL, coalesce(chunks, 0), 0)")
            )
        )
        changes = [
            upsert(CATALOG, catalog_updates.select(SCHEMAS[CATALOG].names), "id"),
            delete(VECTORS, texts.selectExpr("id AS doc_id")),
            upsert(VECTORS, path, "chunk_id"),
        ]
        failed_doc_ids = vectors.filter("error IS NOT NULL").select("doc_id")
        return (
            changes
            if failed_doc_ids.isEmpty()
            else [*changes, delete(VECTORS, failed_doc_ids.distinct())]
        )

    def _stage_vectors(self, chunks: DataFrame) -> tuple[str, DataFrame]:
        """Embed each chunk once and stage the result without committing it."""
        payload = chunks.select(
            [name for name in CHUNK_VECTORS.names if name != "embedding"]
        )
        # Embedding is the expensive step, so repartition by chunk to spread even one huge document across all cores.
        embedded = self.embedder.embed(repartition_by_key(payload, "chunk_id"), "text")
        embedded = embedded.withColumn("point_id", uuid5(col("chunk_id")))
        path = self.store.stage(VECTORS, embedded)
        return path, PARQUET.read(self.spark, [path], embedded.schema)


def _with_outcome(
    after: DataFrame, before: DataFrame, upserted: DataFrame, key: str
) -> DataFrame:
    replaced = before.join(upserted, key, "left_semi").selectExpr(
        key, "'replaced' AS outcome"
    )
    outcomes = (
        upserted.select(key).join(replaced, key, "left").fillna({"outcome": "inserted"})
    )
    # Materialize first so Spark has size statistics and avoids shuffling the whole table for a small upsert.
    return after.join(materialize(outcomes), key, "left").fillna({"outcome": "kept"})
