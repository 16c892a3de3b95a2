"""Validation of incoming questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stewardlake.functions.urls import DEFAULT_LANGUAGE

# Limits on question length (in code points) and on the number of hits requested.
MIN_QUESTION_LENGTH = 3
MAX_QUESTION_LENGTH = 1000
DEFAULT_TOP_K = 5
MAX_TOP_K = 10


def validate_questions(questions: DataFrame) -> DataFrame:
    """Fill in the default language and top_k, and add a reject_reason, which is null for valid questions."""
    length = coalesce(F.length("question"), lit(0))
    reason = (
        when(~length.between(MIN_QUESTION_LENGTH, MAX_QUESTION_LENGTH), "bad_question")
        .when(~col("language").rlike(r"\A[a-z]{2}\z"), "bad_language")
        .when(~col("top_k").between(1, MAX_TOP_K), "bad_top_k")
    )
    return questions.fillna(
        {"language": DEFAULT_LANGUAGE, "top_k": DEFAULT_TOP_K}
    ).withColumn("reject_reason", reason)


def get_accepted_questions(questions: DataFrame) -> DataFrame:
    """Return the questions that pass validation, with defaults applied and deduplicated by question_id."""
    accepted = (
        validate_questions(questions)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )
    return accepted.dropDuplicates(["question_id"])


def rejected_questions(questions: DataFrame) -> DataFrame:
    """Return the distinct questions that fail validation, with their reject_reason."""
    rejected = validate_questions(questions).filter("reject_reason IS NOT NULL")
    return rejected.select(
        "question_id", "question", "language", "top_k", "reject_reason"
    ).distinct()
