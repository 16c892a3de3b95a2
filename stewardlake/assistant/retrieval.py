"""Retrieve the nearest chunks for each question by vector similarity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from stewardlake.assistant.questions import DEFAULT_TOP_K, MAX_TOP_K
from stewardlake.assistant.vector_index import StoredChunks, VectorIndex, nearest_of_all
from stewardlake.corpus.validation import DEFAULT_DOC_TYPE
from stewardlake.functions.urls import DEFAULT_LANGUAGE
from stewardlake.functions.vectors import DIMENSIONS, is_valid_embedding
from stewardlake.operators.joins import get_new_rows
from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.session import materialize

SCORE_DECIMALS = 4

# Questions with fewer same-language hits than this also get English fallback hits.
MIN_OWN_LANGUAGE_HITS = 3

# Default values for null chunk fields in search results.
PAYLOAD_DEFAULTS = {
    "doc_id": "",
    "filename": "",
    "text": "",
    "chunk_index": 0,
    "language": DEFAULT_LANGUAGE,
    "doc_type": DEFAULT_DOC_TYPE,
}


class StaleIndexError(RuntimeError):
    """Raised when an index is out of sync with its chunks. A `SyncedIndex` refreshes itself instead."""


@dataclass(frozen=True)
class Hits:
    """Search results. `ranked` holds (question_id, hit_rank, chunk_id, similarity_score) without the chunk payload."""

    ranked: DataFrame
    chunks: DataFrame

    @classmethod
    def stored(cls, ranked: DataFrame, chunks: DataFrame) -> Hits:
        """Materialize the ranking so that downstream reads and task retries don't recompute the expensive search."""
        return cls(
            materialize(
                ranked.select("question_id", "hit_rank", "chunk_id", "similarity_score")
            ),
            chunks,
        )

    def with_payload(self) -> DataFrame:
        """Return the hits joined with chunk text and metadata, which are fetched only for the top-k results."""
        payload = self.chunks.select("chunk_id", *PAYLOAD_DEFAULTS).fillna(
            PAYLOAD_DEFAULTS
        )
        return salted_join(
            self.ranked, payload, "chunk_id", row_id="question_id"
        ).select(
            "question_id",
            "hit_rank",
            "chunk_id",
            "doc_id",
            "filename",
            "text",
            "chunk_index",
            "similarity_score",
            "language",
            "doc_type",
        )


def search(
    questions: DataFrame,
    chunks: DataFrame,
    dimensions: int = DIMENSIONS,
    index: VectorIndex | None = None,
) -> Hits:
    """Return the top_k chunks for each distinct question, filtered by its language if specified.

    The search is exact unless an `index` of the chunks is given.
    """
    queries = questions.fillna({"top_k": DEFAULT_TOP_K}).selectExpr(
        "question_id", "embedding", "top_k AS k", "nullif(language, '') AS language"
    )
    matches = _find_nearest_chunks(
        queries.filter(col("k").between(1, MAX_TOP_K)), chunks, dimensions, index
    )
    return Hits.stored(matches.withColumnRenamed("rank", "hit_rank"), chunks)


def search_with_fallback(
    questions: DataFrame,
    chunks: DataFrame,
    dimensions: int = DIMENSIONS,
    index: VectorIndex | StoredChunks | None = None,
) -> Hits:
    """Return the top_k chunks for each accepted question. The search is exact unless `index` is a `VectorIndex`.

    English questions search all languages. Other questions search their own language, plus English if that yields
    too few hits. The need for a fallback is determined up front from top_k and the number of valid chunks in the
    language, so all searches run in a single pass.
    """
    valid_chunks = chunks.filter(
        (col("language") != DEFAULT_LANGUAGE)
        & is_valid_embedding(col("embedding"), dimensions)
    )
    chunk_counts = materialize(
        valid_chunks.groupBy("language").agg(count("*").alias("own_chunks"))
    )
    questions = questions.join(
        broadcast_if_small(chunk_counts), "language", "left"
    ).fillna({"own_chunks": 0})
    languages = (
        when(col("language") == DEFAULT_LANGUAGE, array(lit(None)))
        .when(least("top_k", "own_chunks") >= MIN_OWN_LANGUAGE_HITS, array("language"))
        .otherwise(array("language", lit(DEFAULT_LANGUAGE)))
    )
    queries = questions.select(
        "question_id",
        "embedding",
        col("top_k").alias("k"),
        posexplode(languages).alias("attempt", "language"),
    )
    is_primary_search = col("attempt") == 0
    question_window = Window.partitionBy("question_id")
    rank_window = question_window.orderBy(desc("similarity_score"), "attempt", "rank")
    ranked = (
        _find_nearest_chunks(queries, chunks, dimensions, index)
        .withColumn("own_hits", count_if(is_primary_search).over(question_window))
        .filter(is_primary_search | (col("own_hits") < MIN_OWN_LANGUAGE_HITS))
        .withColumn("hit_rank", row_number().over(rank_window))
        .filter("hit_rank <= k")
    )
    return Hits.stored(ranked, chunks)


def count_document_citations(catalog: DataFrame, hits: Hits) -> DataFrame:
    """Count how often each catalog document is retrieved, including documents with no hits."""
    citation_stats = (
        hits.with_payload()
        .groupBy("doc_id")
        .agg(
            count("*").alias("hits"),
            count_distinct("question_id").alias("questions"),
            count_if(col("hit_rank") == 1).alias("first_hits"),
            F.max("similarity_score").alias("best_score"),
        )
    )
    joined = catalog.selectExpr("id AS doc_id", "title").join(
        citation_stats, "doc_id", "left"
    )
    return joined.fillna(0, ["hits", "questions", "first_hits"])


def _find_nearest_chunks(
    queries: DataFrame,
    chunks: DataFrame,
    dimensions: int,
    index: VectorIndex | StoredChunks | None,
) -> DataFrame:
    if index is None:
        matches = nearest_of_all(queries, chunks, MAX_TOP_K, dimensions)
    elif isinstance(index, StoredChunks):
        matches = index.nearest(queries, MAX_TOP_K)
    else:
        matches = materialize(index.nearest(queries, MAX_TOP_K))
        if not get_new_rows(
            matches.select("chunk_id").distinct(), chunks, ["chunk_id"]
        ).isEmpty():
            raise StaleIndexError(
                f"The index in {index.store.folder.path} holds chunks that no longer exist"
            )
    return matches.withColumn("similarity_score", F.round("cosine", SCORE_DECIMALS))
