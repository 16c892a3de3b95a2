"""Quality metrics for approximate algorithms and trained models, computed with NumPy from the input tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from tests.support import Record, read_records


def read_normalised_embeddings(folder: str, table_name: str, key_col: str) -> dict:
    """Return a table's valid embeddings, L2-normalised and keyed by `key_col`."""
    vectors = {
        row[key_col]: np.array(row["embedding"] or [], dtype=float)
        for row in read_records(folder, table_name)
    }
    return {
        k: v / np.linalg.norm(v)
        for k, v in vectors.items()
        if len(v) == 768 and np.isfinite(v).all() and v.any()
    }


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def strong_pair_recall(folder: str, hits: list[Record]) -> float:
    """Return the recall of `hits` on exact top-5 pairs with cosine similarity >= 0.5, validating scores and ranks."""
    questions = read_normalised_embeddings(folder, "questions", "question_id")
    chunks = read_normalised_embeddings(folder, "chunk_vectors", "chunk_id")
    scores_by_question = defaultdict(list)
    for hit in sorted(
        hits, key=lambda hit: (-hit["similarity_score"], hit["chunk_id"])
    ):
        scores_by_question[hit["question_id"]].append(hit["similarity_score"])
        assert hit["hit_rank"] == len(scores_by_question[hit["question_id"]]) <= 5
        assert (
            abs(
                hit["similarity_score"]
                - questions[hit["question_id"]] @ chunks[hit["chunk_id"]]
            )
            < 1e-9
        )
    chunk_matrix = np.array(list(chunks.values()))
    num_relevant = 0
    num_recalled = 0
    for question_id, vector in questions.items():
        top_scores = [
            cosine for cosine in np.sort(chunk_matrix @ vector)[-5:] if cosine >= 0.5
        ]
        num_relevant += len(top_scores)
        num_recalled += (
            sum(
                score >= top_scores[0] - 1e-9
                for score in scores_by_question[question_id]
            )
            if top_scores
            else 0
        )
    return num_recalled / num_relevant


def cluster_quality(folder: str, assignments: list[Record]) -> tuple[float, float]:
    """Validate `assignments`; return the mean centroid similarity and the fraction assigned to the nearest centroid."""
    questions = read_normalised_embeddings(folder, "questions", "question_id")
    assert sorted(row["question_id"] for row in assignments) == sorted(questions)
    vectors = np.array([questions[row["question_id"]] for row in assignments])
    _, labels, sizes = np.unique(
        [row["cluster_id"] for row in assignments],
        return_inverse=True,
        return_counts=True,
    )
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(len(sizes))]
    )
    similarities = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_similarities = similarities[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        [row["similarity"] for row in assignments], assigned_similarities, atol=1e-5
    )
    assert [row["cluster_size"] for row in assignments] == list(sizes[labels])
    return (
        assigned_similarities.mean(),
        (assigned_similarities >= similarities.max(axis=1) - 1e-9).mean(),
    )
