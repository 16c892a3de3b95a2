"""Spherical k-means: cluster embeddings by cosine similarity.

Each iteration is one Spark job. Tasks assign rows with a matrix multiplication and compute partial sums per centroid,
which Spark then merges. Spark ML's k-means compares one pair of vectors at a time, which is too slow for thousands of
centroids, and can fail on data with many duplicate vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, get
from pyspark.sql.types import ArrayType

from stewardlake.functions.vectors import (
    to_list_array,
    normalize_rows,
    filter_valid_vectors,
)
from stewardlake.operators.sizing import limit_arrow_batch_size
from stewardlake.schemas import DOUBLE, INT, LONG, VECTOR, struct

# Every task holds all centroids in memory: 48 MiB at this limit with 768 dimensions.
MAX_CENTROIDS = 16_384

_SEED_ROWS_PER_CENTROID = 16
_MAX_KMEANS_PLUS_PLUS_SEEDS = 128
_ROWS_PER_PRODUCT = 512
_SCORES_PER_PRODUCT = 1 << 19

_CENTROIDS_SCHEMA = struct(centre_id=INT, centre=VECTOR)
_MEMBERSHIP_SCHEMA = struct(centre_id=INT, similarity=DOUBLE)
_PARTIAL_SUMS_SCHEMA = struct(
    centre_id=INT, total=ArrayType(DOUBLE), members=LONG, moved=LONG
)


class Centroids:
    """Up to `MAX_CENTROIDS` unit vectors with ascending ids, broadcast so rows can be scored without a shuffle."""

    def __init__(
        self, spark: SparkSession, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        if len(ids) > MAX_CENTROIDS:
            raise ValueError(f"{len(ids)} centres are too many to broadcast")
        limit_arrow_batch_size(spark)
        self.spark = spark
        self.count, self.dimensions = vectors.shape
        self.shared = spark.sparkContext.broadcast(
            (ids.astype(np.int32), normalize_rows(vectors))
        )

    @classmethod
    def from_table(cls, centroids_df: DataFrame, dimensions: int) -> Centroids:
        """Load centroids from a DataFrame produced by `to_table`."""
        return _centroids_from_table(
            centroids_df.sparkSession, centroids_df.toArrow(), dimensions
        )

    def to_table(self) -> DataFrame:
        """Return the centroids as a (centre_id, centre) DataFrame."""
        ids, vectors = self.shared.value
        table = pa.table(
            [ids, to_list_array(vectors, np.arange(self.count), self.count)],
            _CENTROIDS_SCHEMA.names,
        )
        return self.spark.createDataFrame(table, _CENTROIDS_SCHEMA)

    def closest(self, embedding: Column) -> Column:
        """Return the id of the nearest centroid, or null for an invalid embedding."""
        return get(self.promising(embedding, at_least=1, at_most=1), 0)

    def promising(
        self, embedding: Column, at_least: int, at_most: int, ratio: float = 1.0
    ) -> Column:
        """Return the ids of up to `at_most` centroids, nearest first, or an empty array for an invalid embedding.

        After the first `at_least`, a centroid needs a cosine similarity of at least `ratio` times the highest.
        """
        centroids_bc, dimensions, at_most = (
            self.shared,
            self.dimensions,
            min(at_most, self.count),
        )
        if at_most == 0:
            return array().cast(ArrayType(INT))

        @arrow_udf(ArrayType(INT))
        def find_candidate_centroids(embeddings: pa.Array) -> pa.Array:
            ids, centroids = centroids_bc.value
            valid_indices, vectors = filter_valid_vectors(embeddings, dimensions)
            nearest_indices, similarities = _find_nearest_centroids(
                normalize_rows(vectors), centroids, at_most
            )
            is_candidate = (np.arange(at_most) < at_least) | (
                similarities >= ratio * similarities[:, :1]
            )
            list_lengths = np.zeros(len(embeddings) + 1, dtype=np.int32)
            list_lengths[valid_indices + 1] = is_candidate.sum(axis=1)
            return pa.ListArray.from_arrays(
                list_lengths.cumsum(dtype=np.int32), ids[nearest_indices[is_candidate]]
            )

        # Mark the UDF nondeterministic so Catalyst does not duplicate the call in every filter on its result.
        return find_candidate_centroids.asNondeterministic()(embedding)


class Clustering(NamedTuple):
    """K-means result. Rows are assigned to the nearest of `assigners`; `means` are those clusters' exact centroids."""

    assigners: Centroids
    means: Centroids

    def membership(self, embedding: Column) -> Column:
        """Return a struct of the assigned centre_id and `similarity` to the cluster mean. Embeddings must be valid."""
        assigners_bc = self.assigners.shared
        means_bc = self.means.shared
        dimensions = self.means.dimensions

        @arrow_udf(_MEMBERSHIP_SCHEMA)
        def assign_clusters(embeddings: pa.Array) -> pa.Array:
            (ids, centroids), (mean_ids, mean_vectors) = (
                assigners_bc.value,
                means_bc.value,
            )
            # A cluster whose vectors sum to zero has no mean direction, so its similarity is 0.
            aligned_means = np.zeros_like(centroids)
            aligned_means[np.searchsorted(ids, mean_ids)] = mean_vectors
            unit_vectors = normalize_rows(
                filter_valid_vectors(embeddings, dimensions)[1]
            )
            labels = _assign_to_centroids(unit_vectors, centroids)
            similarities = (
                (unit_vectors * aligned_means[labels])
                .sum(axis=1, dtype=np.float64)
                .clip(-1, 1)
            )
            return pa.StructArray.from_arrays(
                [ids[labels], similarities], _MEMBERSHIP_SCHEMA.names
            )

        return assign_clusters(embedding)


def k_means(
    df: DataFrame, k: int, dimensions: int, max_steps: int, tolerance: float
) -> Clustering:
    """Cluster a materialized DataFrame of valid `embedding` values into at most `k` clusters.

    Converges when the fraction of rows closer to another cluster's mean than to their own is at most `tolerance`.
    """
    if not 1 <= k <= MAX_CENTROIDS:
        raise ValueError(f"The number of centres must be from 1 to {MAX_CENTROIDS}")
    df = df.select("embedding")
    centroids = _init_centroids(df, k, dimensions)
    if centroids.count == 0:
        return Clustering(centroids, centroids)
    means, _ = _update_centroids(df, centroids, centroids)
    for _ in range(max_steps if means.count else 0):
        next_means, reassigned_fraction = _update_centroids(df, means, centroids)
        if reassigned_fraction <= tolerance:
            break
        centroids, means = means, next_means
    return Clustering(centroids, means)


def _update_centroids(
    df: DataFrame, current: Centroids, previous: Centroids
) -> tuple[Centroids, float]:
    """Assign rows to `current` and return the cluster means and the fraction of rows reassigned since `previous`."""
    current_bc = current.shared
    previous_bc = previous.shared
    dimensions = current.dimensions

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (ids, centroids), (prev_ids, prev_centroids) = (
            current_bc.value,
            previous_bc.value,
        )
        totals = np.zeros(centroids.shape)
        counts, reassigned = np.zeros((2, len(ids)), dtype=np.int64)
        for batch in batches:
            unit_vectors = normalize_rows(
                filter_valid_vectors(batch["embedding"], dimensions)[1]
            )
            labels = _assign_to_centroids(unit_vectors, centroids)
            for label in np.unique(labels):
                totals[label] += unit_vectors[labels == label].sum(
                    axis=0, dtype=np.float64
                )
            np.add.at(counts, labels, 1)
            np.add.at(
                reassigned,
                labels,
                ids[labels]
                != prev_ids[_assign_to_centroids(unit_vectors, prev_centroids)],
            )
        nonempty = np.flatnonzero(counts)
        sums = to_list_array(totals[nonempty], np.arange(len(nonempty)), len(nonempty))
        yield pa.record_batch(
            [ids[nonempty], sums, counts[nonempty], reassigned[nonempty]],
            _PARTIAL_SUMS_SCHEMA.names,
        )

    cluster_stats = (
        df.mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("centre_id")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("centre"),
            F.sum("members").alias("members"),
            F.sum("moved").alias("moved"),
        )
        .toArrow()
    )
    reassigned_fraction = np.sum(cluster_stats["moved"]) / np.sum(
        cluster_stats["members"]
    )
    return (
        _centroids_from_table(current.spark, cluster_stats, dimensions),
        reassigned_fraction,
    )


def _init_centroids(df: DataFrame, k: int, dimensions: int) -> Centroids:
    """Choose initial centroids from a sample whose target size depends only on `k`."""
    sample_size = min(k * _SEED_ROWS_PER_CENTROID, MAX_CENTROIDS)
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0).toArrow()
    unit_vectors = np.unique(
        normalize_rows(filter_valid_vectors(sample["embedding"], dimensions)[1]), axis=0
    )
    rng = np.random.default_rng(0)
    if len(unit_vectors) and k <= _MAX_KMEANS_PLUS_PLUS_SEEDS:
        seed_indices = _kmeans_plus_plus(unit_vectors, k, rng)
    else:
        seed_indices = rng.permutation(len(unit_vectors))[:k]
    return Centroids(
        df.sparkSession, np.arange(len(seed_indices)), unit_vectors[seed_indices]
    )


def _kmeans_plus_plus(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator, num_trials: int = 16
) -> list[int]:
    """Select seeds with greedy k-means++: sample candidates by distance and keep the one minimizing total distance."""
    seed_indices: list[int] = []
    distances = np.full(len(unit_vectors), 2.0)
    while len(seed_indices) < k and distances.any():
        candidates = rng.choice(
            len(unit_vectors), num_trials, p=distances / distances.sum()
        )
        candidate_distances = np.minimum(
            distances, 1 - unit_vectors[candidates] @ unit_vectors.T
        )
        best_index = candidate_distances.sum(axis=1).argmin()
        seed_indices.append(candidates[best_index])
        # Floating-point error leaves a small nonzero distance between identical unit vectors.
        distances = np.where(
            candidate_distances[best_index] < 1e-5, 0, candidate_distances[best_index]
        )
    return seed_indices


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the `k` nearest centroids for each vector."""
    indices = np.empty((len(unit_vectors), k), dtype=np.int64)
    similarities = np.empty((len(unit_vectors), k))
    block_size = min(_ROWS_PER_PRODUCT, _SCORES_PER_PRODUCT // max(len(centroids), 1))
    for start in range(0, len(unit_vectors), block_size):
        block = slice(start, start + block_size)
        scores = unit_vectors[block] @ centroids.T
        indices[block] = (
            scores.argmax(axis=1)[:, None] if k == 1 else np.argsort(-scores)[:, :k]
        )
        similarities[block] = np.take_along_axis(scores, indices[block], axis=1)
    return indices, similarities


def _assign_to_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    indices, _ = _find_nearest_centroids(unit_vectors, centroids, 1)
    return indices[:, 0]


def _centroids_from_table(
    spark: SparkSession, table: pa.Table, dimensions: int
) -> Centroids:
    table = table.sort_by("centre_id")
    valid_indices, vectors = filter_valid_vectors(table["centre"], dimensions)
    return Centroids(spark, np.asarray(table["centre_id"])[valid_indices], vectors)
