"""Cluster questions into topics by the cosine similarity of their embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from stewardlake.functions.vectors import DIMENSIONS, is_valid_embedding
from stewardlake.operators.centres import Centroids, Clustering, k_means
from stewardlake.session import checkpoint
from stewardlake.sources.store import Store, replace

TOPIC_CENTROIDS = "subject_centres"
MAX_TOPICS = 32
MAX_ITERATIONS = 50

# Convergence threshold: the fraction of questions that may be closer to another topic's centroid than to their own.
TOLERANCE = 0.02


def cluster_questions(
    questions_df: DataFrame,
    store: Store,
    max_topics: int = MAX_TOPICS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return (question_id, cluster_id, similarity, cluster_size) for each distinct question with a valid embedding.

    `similarity` is the cosine similarity to the question's cluster centroid. The centroids are saved to the store.
    """
    valid_df = checkpoint(_get_valid_questions(questions_df, dimensions))
    clustering = k_means(valid_df, max_topics, dimensions, MAX_ITERATIONS, TOLERANCE)
    store.commit(replace(TOPIC_CENTROIDS, clustering.means.to_table()))
    clustered_df = checkpoint(_assign_clusters(valid_df, clustering))
    cluster_sizes_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return clustered_df.join(broadcast(cluster_sizes_df), "cluster_id").select(
        *clustered_df.columns, "cluster_size"
    )


def assign_questions(
    questions_df: DataFrame, store: Store, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Assign new questions to the saved centroids, returning (question_id, cluster_id, similarity)."""
    centroids = Centroids.from_table(store.read(TOPIC_CENTROIDS), dimensions)
    return _assign_clusters(
        _get_valid_questions(questions_df, dimensions), Clustering(centroids, centroids)
    )


def knowledge_gaps(clustered_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return each topic's escalation rate among scored questions, and the escalated question nearest its centroid.

    Topics with many escalations need more documentation.
    """
    ranking_expr = "if(escalate, struct(similarity, question_id), NULL)"
    return (
        clustered_df.join(scored_df, "question_id")
        .groupBy("cluster_id")
        .agg(
            expr("count(*) AS questions"),
            expr("count_if(escalate) AS escalated"),
            expr("count_if(escalate) / count(*) AS escalation_rate"),
            expr("avg(best_score) AS mean_best_score"),
            expr(f"max_by(question, {ranking_expr}) AS typical_escalated_question"),
        )
    )


def _get_valid_questions(questions_df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = questions_df.filter(is_valid_embedding(col("embedding"), dimensions))
    return valid_df.select("question_id", "embedding").dropDuplicates(["question_id"])


def _assign_clusters(questions_df: DataFrame, clustering: Clustering) -> DataFrame:
    clustered_df = questions_df.withColumn(
        "member", clustering.membership(col("embedding"))
    )
    return clustered_df.selectExpr(
        "question_id", "member.centre_id AS cluster_id", "member.similarity"
    )
