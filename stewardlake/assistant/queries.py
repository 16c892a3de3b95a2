"""Assistant jobs over a directory of Parquet tables. Output is stored in new subdirectories of the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stewardlake.assistant import (
    answers,
    confidence,
    generated_sql,
    questions,
    retrieval,
)
from stewardlake.assistant.replies import Chat
from stewardlake.assistant.vector_index import VectorIndex
from stewardlake.functions.text import first_select_statement, strip_code_fences
from stewardlake.session import scratch_folder
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables
from stewardlake.warehouse.loading import Warehouse


def validate_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's language and top_k with defaults applied, plus a reject_reason if it is invalid."""
    validated = questions.validate_questions(Tables(spark, folder)["questions"])
    return validated.select(
        "question_id", "language", "top_k", "reject_reason"
    ).distinct()


def similarity_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top-k nearest chunks for each question, filtered by its language if specified."""
    tables = Tables(spark, folder)
    return retrieval.search(
        tables["questions"].dropDuplicates(["question_id"]), tables["chunk_vectors"]
    ).with_payload()


def approx_similarity_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a vector index, then return the five approximate nearest chunks for each question."""
    tables = Tables(spark, folder)
    return _build_index(tables).search(
        tables["questions"].dropDuplicates(["question_id"])
    )


def retrieve_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve chunks in each valid question's language, adding English chunks when there are too few hits."""
    _, hits = _retrieve_hits(spark, folder)
    return hits.with_payload()


def score_confidence(
    spark: SparkSession, folder: str, threshold: float = confidence.CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Rate each valid question's retrieval confidence as high, medium or low, and escalate those rated low."""
    accepted, hits = _retrieve_hits(spark, folder)
    return confidence.score_confidence(accepted.select("question_id"), hits, threshold)


def assemble_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt for each question that has hits."""
    prompts = answers.build_prompts(*_retrieve_hits(spark, folder))
    return prompts.filter("hit_count > 0").select("question_id", "hit_count", "prompt")


def generate_answers(
    spark: SparkSession, folder: str, chat: Chat = Chat()
) -> DataFrame:
    """Call the model for each question that has hits and return the stored reply or error."""
    store = Store(spark, scratch_folder(spark, "answers"))
    generated = answers.generate_answers(*_retrieve_hits(spark, folder), store, chat)
    return generated.filter("hit_count > 0").select(
        "question_id", "hit_count", "answer", "error"
    )


def answer_questions(
    spark: SparkSession, folder: str, chat: Chat = Chat()
) -> DataFrame:
    """Return an answer for each valid question, with its sources, confidence and escalation flag."""
    tables = Tables(spark, folder)
    store = Store(spark, scratch_folder(spark, "answers"))
    return answers.answer_questions(
        tables["questions"], tables["chunk_vectors"], store, chat
    )


def answer_from_index(
    spark: SparkSession, folder: str, chat: Chat = Chat()
) -> DataFrame:
    """Return a scored answer for each valid question, using a vector index instead of brute-force search."""
    tables = Tables(spark, folder)
    store = Store(spark, scratch_folder(spark, "answers"))
    return answers.answer_questions(
        tables["questions"],
        tables["chunk_vectors"],
        store,
        chat,
        index=_build_index(tables),
    )


def document_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each catalog document is retrieved for the questions."""
    _, hits = _retrieve_hits(spark, folder)
    return retrieval.count_document_citations(
        Tables(spark, folder)["document_catalog"], hits
    )


def flag_uncertain_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag logged replies for escalation if they indicate insufficient context, regardless of score."""
    unscored = _read_logged_replies(spark, folder).selectExpr(
        "*",
        "false AS escalate",
        "string(NULL) AS confidence",
        "string(NULL) AS escalation_reason",
    )
    flagged = confidence.escalate_declined(unscored, col("reply"))
    return (
        flagged.drop("reply")
        .withColumnRenamed("confidence", "forced_confidence")
        .distinct()
    )


def extract_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged reply's first SELECT statement and its full text with code fences stripped."""
    reply = col("reply")
    return (
        _read_logged_replies(spark, folder)
        .distinct()
        .withColumns(
            {
                "statement": first_select_statement(reply),
                "unfenced": strip_code_fences(reply),
            }
        )
        .drop("reply")
    )


def answer_with_generated_sql(
    spark: SparkSession, folder: str, chat: Chat | None = None
) -> DataFrame:
    """Load the warehouse and run generated SQL for each question. If `chat` is None, replay the logged replies."""
    tables = Tables(spark, folder)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.refresh(Landing.from_tables(tables), tables["code_lists"])
    if chat is None:
        replies = (
            _read_logged_replies(spark, folder)
            .distinct()
            .selectExpr("*", "string(NULL) AS error")
        )
    else:
        replies = generated_sql.generate_sql(
            tables["questions"], chat, Store(spark, scratch_folder(spark, "answers"))
        )
    return generated_sql.execute_generated_sql(replies, warehouse)


def _build_index(tables: Tables) -> VectorIndex:
    index = VectorIndex(tables.spark, scratch_folder(tables.spark, "vector-index"))
    index.build(tables["chunk_vectors"])
    return index


def _retrieve_hits(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, retrieval.Hits]:
    tables = Tables(spark, folder)
    accepted = questions.get_accepted_questions(tables["questions"])
    return accepted, retrieval.search_with_fallback(accepted, tables["chunk_vectors"])


def _read_logged_replies(spark: SparkSession, folder: str) -> DataFrame:
    return (
        Tables(spark, folder)["questions"]
        .selectExpr("question_id", "logged_reply AS reply")
        .dropna()
    )
