"""Answer confidence scoring and rules for escalating to a human."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, lower, when

from stewardlake.assistant.retrieval import Hits

# Confidence is medium when best_score >= threshold, and high when best_score >= threshold + margin.
CONFIDENCE_THRESHOLD = 0.72
HIGH_CONFIDENCE_MARGIN = 0.10

# The phrase that indicates the model declined to answer, and the fixed escalation reasons.
INSUFFICIENT_CONTEXT_PHRASE = "I don't have enough information"
INSUFFICIENT_CONTEXT_REASON = "LLM indicated insufficient context"
NO_HITS_REASON = "No relevant documents found in knowledge base"


def score_confidence(
    questions: DataFrame, hits: Hits, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add hit_count, best_score and the `with_confidence` columns to each question."""
    scores = hits.ranked.groupBy("question_id").agg(
        count("*").cast("int").alias("hit_count"),
        F.max("similarity_score").alias("best_score"),
    )
    return with_confidence(
        questions.join(scores, "question_id", "left").fillna({"hit_count": 0}),
        threshold,
    )


def with_confidence(
    df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add confidence, escalate and escalation_reason based on best_score, where a null score means no hits."""
    score = col("best_score")
    # Round because floating-point addition can give a result slightly above the intended decimal value.
    high_threshold = round(threshold + HIGH_CONFIDENCE_MARGIN, 10)
    low_score_reason = concat(
        lit("Best match similarity ("),
        score.cast("decimal(3,2)").cast("string"),
        lit(f") below threshold ({threshold})"),
    )
    confidence = (
        when(score >= high_threshold, "high")
        .when(score >= threshold, "medium")
        .otherwise("low")
    )
    return df.withColumns(
        {
            "confidence": confidence,
            "escalate": confidence == "low",
            "escalation_reason": when(score.isNull(), NO_HITS_REASON).when(
                score < threshold, low_score_reason
            ),
        }
    )


def is_declined(reply: Column) -> Column:
    """Return whether the reply contains the insufficient-context phrase (case-insensitive); false for null."""
    return coalesce(
        lower(reply).contains(INSUFFICIENT_CONTEXT_PHRASE.lower()), lit(False)
    )


def escalate_declined(scored: DataFrame, reply: Column) -> DataFrame:
    """Force low confidence and escalation where the model declined to answer, regardless of retrieval score."""
    overrides = {
        "confidence": "low",
        "escalate": True,
        "escalation_reason": INSUFFICIENT_CONTEXT_REASON,
    }
    declined = is_declined(reply)
    return scored.withColumns(
        {
            name: when(declined, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
