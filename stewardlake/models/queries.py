"""Fit models on a folder of Parquet tables. Each model is saved in a new subfolder of the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardlake.assistant.confidence import score_confidence
from stewardlake.assistant.questions import get_accepted_questions
from stewardlake.assistant.retrieval import search_with_fallback
from stewardlake.assistant.vector_index import VectorIndex
from stewardlake.models import subjects
from stewardlake.models.case_mix import observed_to_expected
from stewardlake.models.examples import (
    deviation_examples,
    duration_examples,
    prescribing_examples,
)
from stewardlake.models.linear import PositiveAmountModel, ProbabilityModel
from stewardlake.session import scratch_folder
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables


def predict_prescribing(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each patient's probability of receiving an antimicrobial from their symptoms and care setting."""
    scored_df = _scored_patients(spark, folder)
    return scored_df.selectExpr(
        "patient_id", "data_split", "label AS treated", "estimate AS probability"
    )


def institution_case_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and expected treated patient counts per institution, adjusted for symptoms and care setting."""
    return observed_to_expected(_scored_patients(spark, folder))


def predict_guideline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of drug guideline deviation for each treatment, including unassessed ones."""
    examples_df = deviation_examples(Landing.from_tables(Tables(spark, folder)))
    scored_df = ProbabilityModel(_model_store(spark)).fit_and_score(examples_df)
    return scored_df.selectExpr(
        "treatment_id", "data_split", "label AS deviates", "estimate AS probability"
    )


def impute_therapy_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each treatment's intended duration from its diagnosis and drug."""
    examples_df = duration_examples(Tables(spark, folder)["treatments"])
    scored_df = PositiveAmountModel(_model_store(spark)).fit_and_score(examples_df)
    return scored_df.selectExpr(
        "treatment_id",
        "data_split",
        "label AS recorded_days",
        "estimate AS estimated_days",
    )


def cluster_questions(
    spark: SparkSession, folder: str, max_subjects: int = subjects.MAX_TOPICS
) -> DataFrame:
    """Cluster questions into topics by their embeddings."""
    return subjects.cluster_questions(
        Tables(spark, folder)["questions"], _model_store(spark), max_subjects
    )


def knowledge_gaps(
    spark: SparkSession, folder: str, max_subjects: int = subjects.MAX_TOPICS
) -> DataFrame:
    """Count the valid questions per topic that the knowledge base cannot answer with confidence."""
    tables = Tables(spark, folder)
    valid_df = get_accepted_questions(tables["questions"])
    index = VectorIndex(spark, scratch_folder(spark, "vector-index"))
    index.build(tables["chunk_vectors"])
    scored_df = score_confidence(
        valid_df, search_with_fallback(valid_df, tables["chunk_vectors"], index=index)
    )
    return subjects.knowledge_gaps(
        subjects.cluster_questions(valid_df, _model_store(spark), max_subjects),
        scored_df,
    )


def _scored_patients(spark: SparkSession, folder: str) -> DataFrame:
    examples_df = prescribing_examples(Landing.from_tables(Tables(spark, folder)))
    return ProbabilityModel(_model_store(spark)).fit_and_score(examples_df)


def _model_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "model"))
