"""Streaming jobs that escalate and monitor incoming questions."""

from __future__ import annotations

from contextlib import AbstractContextManager, closing, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stewardlake.assistant.answers import REJECTED_QUESTIONS
from stewardlake.assistant.confidence import (
    CONFIDENCE_THRESHOLD,
    is_declined,
    score_confidence,
)
from stewardlake.assistant.questions import (
    get_accepted_questions,
    rejected_questions,
    validate_questions,
)
from stewardlake.assistant.retrieval import search_with_fallback
from stewardlake.assistant.vector_index import StoredChunks, VectorIndex
from stewardlake.schemas import DOUBLE, LONG, TEXT, TIME, struct
from stewardlake.sources.store import Change, Store, append
from stewardlake.streaming.runtime import (
    StoreStream,
    counting_stream,
    deduplicate_stream,
)

ESCALATIONS = "escalations"
DAILY_QUESTIONS = "daily_questions"

_ESCALATION_SCHEMA = struct(
    question_id=LONG,
    asked_at=TIME,
    question=TEXT,
    language=TEXT,
    best_score=DOUBLE,
    escalation_reason=TEXT,
)


def escalation_stream(
    questions: DataFrame,
    chunks: DataFrame,
    store: Store,
    threshold: float = CONFIDENCE_THRESHOLD,
    index: VectorIndex | None = None,
) -> StoreStream:
    """Search `chunks` for each question and append low-confidence questions to `ESCALATIONS` without duplicates.

    Invalid questions go to `REJECTED_QUESTIONS` with a reject reason. Without an `index`, each micro-batch runs a
    brute-force search over a copy of the chunks that is materialized once and deleted when the stream stops.
    """
    store.create(
        {
            ESCALATIONS: _ESCALATION_SCHEMA,
            REJECTED_QUESTIONS: rejected_questions(questions).schema,
        }
    )

    def open_search_index() -> AbstractContextManager[VectorIndex | StoredChunks]:
        return closing(StoredChunks(chunks)) if index is None else nullcontext(index)

    def build_changes(
        batch_df: DataFrame, search_index: VectorIndex | StoredChunks
    ) -> list[Change]:
        accepted_df = get_accepted_questions(batch_df)
        scored_df = score_confidence(
            accepted_df,
            search_with_fallback(accepted_df, chunks, index=search_index),
            threshold,
        )
        outputs_by_table = {
            ESCALATIONS: scored_df.filter("escalate").select(_ESCALATION_SCHEMA.names),
            REJECTED_QUESTIONS: rejected_questions(batch_df),
        }
        return [
            append(
                table,
                df.join(
                    store.read(table, batch_df.select("question_id")),
                    "question_id",
                    "left_anti",
                ),
            )
            for table, df in outputs_by_table.items()
        ]

    return StoreStream(
        ESCALATIONS,
        questions.drop("logged_reply"),
        store,
        build_changes,
        open_search_index,
    )


def question_monitor_stream(questions: DataFrame, store: Store) -> StoreStream:
    """Maintain total, invalid and declined question counts per day and language in `DAILY_QUESTIONS`."""
    is_invalid = col("reject_reason").isNotNull()
    question_metrics = validate_questions(questions).select(
        "question_id",
        col("asked_at").cast("date").alias("asked_on"),
        "language",
        lit(1).cast("bigint").alias("questions"),
        is_invalid.cast("bigint").alias("invalid"),
        (~is_invalid & is_declined(col("logged_reply")))
        .cast("bigint")
        .alias("declined"),
    )
    increments = deduplicate_stream(question_metrics).drop("question_id")
    return counting_stream(store, DAILY_QUESTIONS, increments, ["asked_on", "language"])
