"""Generate answers to questions, with confidence levels and source citations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from stewardlake.assistant.confidence import (
    CONFIDENCE_THRESHOLD,
    escalate_declined,
    with_confidence,
)
from stewardlake.assistant.questions import get_accepted_questions, rejected_questions
from stewardlake.assistant.replies import Chat
from stewardlake.assistant.retrieval import Hits, search_with_fallback
from stewardlake.assistant.vector_index import VectorIndex
from stewardlake.corpus.embedding import Embedder
from stewardlake.functions.vectors import DIMENSIONS
from stewardlake.operators.sizing import repartition_by_key
from stewardlake.session import materialize, temporary_scratch
from stewardlake.sources.store import Store, replace, upsert

ANSWERS = "answers"
REJECTED_QUESTIONS = "rejected_questions"
FAILED_QUESTIONS = "failed_questions"

NO_ANSWER = "I don't have enough information in my knowledge base to answer this question reliably."
REFUSED_REASON = "A model refused the question"
PASSAGE_SEPARATOR = "\n\n---\n\n"
INSTRUCTIONS = (
    "You staff the help desk for hospitals that survey their antimicrobial prescribing. The passages under CONTEXT are "
    "all you know. Reply briefly, in the language of the question, and name the source of each statement. "
    f'When the passages do not settle the question, reply only: "{NO_ANSWER}"'
)

_ANSWER_COLUMNS = (
    "question_id",
    "answer",
    "confidence",
    "sources",
    "escalate",
    "escalation_reason",
    "language",
)


def build_prompts(questions: DataFrame, hits: Hits) -> DataFrame:
    """Add hit_count, best_score, sources, passages and prompt to each question. `prompt` is null if it has no hits."""
    source = struct("doc_id", "filename", "chunk_index", "similarity_score").alias(
        "source"
    )
    # collect_list is safe here because each question has at most ten hits.
    hits_by_question = (
        hits.with_payload()
        .groupBy("question_id")
        .agg(sort_array(collect_list(struct("hit_rank", source, "text"))).alias("hits"))
    )
    context = array_join(transform("hits", _format_passage), PASSAGE_SEPARATOR)
    return questions.join(hits_by_question, "question_id", "left").select(
        *questions.columns,
        expr("coalesce(array_size(hits), 0) AS hit_count"),
        expr("hits[0].source.similarity_score AS best_score"),
        expr("coalesce(hits.source, array()) AS sources"),
        expr("hits.text AS passages"),
        concat(lit("CONTEXT:\n"), context, lit("\n\nQUESTION:\n"), "question").alias(
            "prompt"
        ),
    )


def generate_answers(
    questions: DataFrame, hits: Hits, store: Store, chat: Chat = Chat()
) -> DataFrame:
    """Add `answer`, or the model's `error`, to the `build_prompts` output. Questions with no hits skip the model."""
    prompts = materialize(
        build_prompts(questions.select("question_id", "question", "language"), hits)
    )
    replies = chat.ask(prompts, INSTRUCTIONS, store)
    return replies.withColumn(
        "answer", when(col("hit_count") == 0, NO_ANSWER).otherwise(col("reply"))
    )


def answer_questions(
    questions: DataFrame,
    chunks: DataFrame,
    store: Store,
    chat: Chat = Chat(),
    embedder: Embedder | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Run validation, retrieval, generation and scoring, then upsert by question_id and return the answers table.

    Every accepted question gets a row. Questions refused by a model are escalated; a model outage fails the job.

    Args:
        questions: Raw, unvalidated questions, possibly with duplicates.
        chunks: Knowledge base chunks with their embeddings.
        store: Destination for answers, cached model replies, rejected questions with their reasons, and this run's
            model refusals with their errors.
        chat: The model used to generate answers.
        embedder: The model used to embed questions. If None, `questions` must have an `embedding` column.
        threshold: Answers with a best score below this value are escalated to a human.
        index: An optional vector index over `chunks`, for when brute-force search would be too slow.
    """
    with temporary_scratch(store.spark):
        accepted = get_accepted_questions(questions)
        if embedder is None:
            prepared, dimensions = (
                accepted.withColumn("error", lit(None).cast("string")),
                DIMENSIONS,
            )
        else:
            prepared = materialize(
                embedder.embed(repartition_by_key(accepted, "question_id"), "question")
            )
            dimensions = embedder.dimensions
        embedded = prepared.filter("error IS NULL")
        generated = generate_answers(
            embedded,
            search_with_fallback(embedded, chunks, dimensions, index),
            store,
            chat,
        )

        scored = escalate_declined(
            with_confidence(generated.filter("error IS NULL"), threshold), col("answer")
        )
        columns = ("question_id", "language", "error")
        refused = generated.select(*columns, "sources").unionByName(
            prepared.select(*columns), allowMissingColumns=True
        )
        refused = refused.filter("error IS NOT NULL").withColumn(
            "sources", coalesce("sources", array())
        )
        fallback = {
            "answer": NO_ANSWER,
            "confidence": "low",
            "escalate": True,
            "escalation_reason": REFUSED_REASON,
        }
        escalated = refused.withColumns(
            {name: lit(value) for name, value in fallback.items()}
        )
        store.commit(
            upsert(
                ANSWERS,
                scored.select(*_ANSWER_COLUMNS).union(
                    escalated.select(*_ANSWER_COLUMNS)
                ),
                "question_id",
            ),
            upsert(REJECTED_QUESTIONS, rejected_questions(questions), "question_id"),
            replace(FAILED_QUESTIONS, refused.select("question_id", "error")),
        )
    return store.read(ANSWERS)


def _format_passage(hit: Column) -> Column:
    return format_string(
        "[Source: %s, chunk %d]\n%s",
        hit.source.filename,
        hit.source.chunk_index,
        hit.text,
    )
