"""Nearest-neighbour search over chunks: exact (brute force) or approximate, using an inverted-file (IVF) index.

The index assigns each chunk to the cell of its nearest k-means centroid. A search probes only the closest cells, so
it may miss a neighbour, but every score it returns is the exact cosine similarity.

Both methods take a DataFrame of searches with `embedding`, `k`, a `language` filter (null for any language), and key
columns that identify each search. They return the key columns and k, plus chunk_id, cosine and rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lit,
    transform,
)

from stewardlake.assistant.questions import DEFAULT_TOP_K
from stewardlake.functions.vectors import DIMENSIONS, is_valid_embedding
from stewardlake.operators.centres import MAX_CENTROIDS, Centroids, k_means
from stewardlake.operators.nearest import StoredPoints, nearest
from stewardlake.operators.sizing import get_min_split_bytes, repartition_by_size
from stewardlake.session import checkpoint, materialize
from stewardlake.sources.store import Change, Step, Store, append, delete, replace

CENTROIDS = "centres"
CELLS = "cells"
BUILD = "build"

TRAINING_ROWS_PER_CELL = 64
TRAINING_STEPS = 8
TRAINING_TOLERANCE = 0.1

# Beyond the minimum number of probes, prune cells whose centroid is less than half as similar as the nearest one.
# Based on Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search", 2021.
MIN_CELLS_SEARCHED = 4
CELL_PRUNING_RATIO = 0.5

_VECTOR_BYTES_PER_TASK = 1 << 19


def nearest_of_all(
    searches: DataFrame, chunks: DataFrame, max_k: int, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the exact nearest neighbours for each search by brute force, in O(searches * chunks)."""
    return _find_nearest_in_cells(
        searches.withColumn("cells", lit([0])),
        _points(chunks, lit(0)),
        max_k,
        dimensions,
    )


class StoredChunks:
    """Static chunks for repeated exact searches. The first search persists a reusable copy; `close` deletes it."""

    def __init__(self, chunks: DataFrame, dimensions: int = DIMENSIONS) -> None:
        self.points = StoredPoints(_points(chunks, lit(0)))
        self.dimensions = dimensions

    def nearest(self, searches: DataFrame, max_k: int) -> DataFrame:
        """Return the exact nearest neighbours for each search."""
        return _find_nearest_in_cells(
            searches.withColumn("cells", lit([0])), self.points, max_k, self.dimensions
        )

    def close(self) -> None:
        """Delete the persisted copy."""
        self.points.close()


class VectorIndex:
    """A persistent IVF index of chunk embeddings, reusable across question batches.

    `cells_searched` is the maximum number of cells probed per search. Higher values improve recall; the default
    is four times the square root of the cell count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: int = DIMENSIONS,
        cells_searched: int | None = None,
    ) -> None:
        self.store = Store(spark, path, layouts={CELLS: ["cell"]})
        self.dimensions = dimensions
        self.cells_searched = cells_searched

    def build(
        self,
        chunks: DataFrame,
        cells: int | None = None,
        training_rows_per_cell: int = TRAINING_ROWS_PER_CELL,
        step: Step | None = None,
    ) -> None:
        """Train centroids on a sample, then index all chunks with valid embeddings. Defaults to about sqrt(n) cells."""
        chunk_count = max(chunks.count(), 1)
        cells = cells or min(math.isqrt(chunk_count), MAX_CENTROIDS)
        centroids = self._train(
            chunks.sample(
                min(1.0, cells * training_rows_per_cell / chunk_count), seed=0
            ),
            cells,
        )
        if centroids.count == 0:
            centroids = self._train(chunks, cells)
        self.store.commit(
            replace(CENTROIDS, centroids.to_table()),
            replace(CELLS, self._filed(chunks, centroids)),
            replace(
                BUILD,
                self.store.spark.range(
                    chunk_count, chunk_count + 1, numPartitions=1
                ).toDF("chunks"),
            ),
            step=step,
        )

    def chunks_at_build(self) -> int:
        """Return the chunk count at the time the centroids were trained."""
        return self.store.read(BUILD).first().chunks

    def add(self, chunks: DataFrame) -> None:
        """Upsert chunks using the existing centroids. Rebuild the index once the corpus has grown severalfold."""
        self.store.commit(*self._additions(chunks))

    def remove(self, documents: DataFrame) -> None:
        """Delete all chunks whose doc_id appears in `documents`."""
        self.store.commit(delete(CELLS, documents.select("doc_id").distinct()))

    def entries(self) -> DataFrame:
        """Return (chunk_id, doc_id, language, embedding, cell) for every indexed chunk."""
        return self.store.read(CELLS)

    def cell_sizes(self) -> DataFrame:
        """Return the chunk count per cell as (cell, chunks), to check the index for skew."""
        return self.store.read(CELLS).groupBy("cell").agg(count("*").alias("chunks"))

    def search(self, questions: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return (question_id, hit_rank, chunk_id, similarity_score) for distinct questions, across all languages."""
        any_language = lit(None).cast("string").alias("language")
        searches = questions.select(
            "question_id", "embedding", lit(top_k).alias("k"), any_language
        )
        hits = self.nearest(searches, top_k)
        return hits.selectExpr(
            "question_id", "rank AS hit_rank", "chunk_id", "cosine AS similarity_score"
        )

    def nearest(self, searches: DataFrame, max_k: int) -> DataFrame:
        """Return the approximate nearest neighbours for each search, with as many hits as an exact search.

        Searches with fewer than k hits in the probed cells fall back to exact search. This happens for rare
        languages, which have few chunks to scan.
        """
        key_columns = [
            name for name in searches.columns if name not in ("embedding", "language")
        ]
        approximate_hits = materialize(
            self._nearest_in_promising_cells(searches, max_k)
        )
        complete_keys = approximate_hits.filter("rank = k").select(key_columns)
        is_valid = is_valid_embedding(col("embedding"), self.dimensions)
        incomplete = materialize(
            searches.join(complete_keys, key_columns, "left_anti")
        ).filter(is_valid)
        languages = (
            incomplete.select("language")
            if incomplete.filter("language IS NULL").isEmpty()
            else None
        )
        exact_hits = nearest_of_all(
            incomplete, self.store.read(CELLS, languages), max_k, self.dimensions
        )
        return approximate_hits.join(
            complete_keys, key_columns, "left_semi"
        ).unionByName(exact_hits)

    def _nearest_in_promising_cells(self, searches: DataFrame, max_k: int) -> DataFrame:
        centroids = self._centres()
        max_probes = self.cells_searched or math.ceil(4 * math.sqrt(centroids.count))
        probe_cells = centroids.promising(
            col("embedding"), MIN_CELLS_SEARCHED, max_probes, CELL_PRUNING_RATIO
        )
        routed_searches = checkpoint(searches.withColumn("cells", probe_cells))
        # Collects at most `MAX_CENTROIDS` ids. A literal filter is pushed down to the scan, enabling file skipping.
        cell_ids = [
            cell
            for (cell,) in routed_searches.select(explode("cells")).distinct().collect()
        ]
        chunks = self.store.read(CELLS)
        if len(cell_ids) < centroids.count:
            chunks = chunks.filter(col("cell").isin(cell_ids))
        return _find_nearest_in_cells(
            routed_searches, _points(chunks, col("cell")), max_k, self.dimensions
        )

    def _additions(self, chunks: DataFrame) -> list[Change]:
        """Build the upsert changes. A chunk with an invalid new embedding is skipped, but its old entry is deleted."""
        return [
            delete(CELLS, chunks.select("chunk_id")),
            append(CELLS, self._filed(chunks, self._centres())),
        ]

    def _centres(self) -> Centroids:
        return Centroids.from_table(self.store.read(CENTROIDS), self.dimensions)

    def _train(self, chunks: DataFrame, cells: int) -> Centroids:
        valid_embeddings = chunks.select("embedding").filter(
            is_valid_embedding(col("embedding"), self.dimensions)
        )
        training_data = checkpoint(valid_embeddings.hint("rebalance"))
        return k_means(
            training_data, cells, self.dimensions, TRAINING_STEPS, TRAINING_TOLERANCE
        ).means

    def _filed(self, chunks: DataFrame, centroids: Centroids) -> DataFrame:
        entries = chunks.select("chunk_id", "doc_id", "language", "embedding")
        entries = repartition_by_size(
            entries, _VECTOR_BYTES_PER_TASK, get_min_split_bytes(self.store.spark)
        )
        assigned_entries = entries.withColumn(
            "cell", centroids.closest(col("embedding"))
        ).filter("cell IS NOT NULL")
        # Cluster by cell so that a search can skip most files; oversized cells are split across files.
        return assigned_entries.hint("rebalance", "cell").sortWithinPartitions("cell")


def _find_nearest_in_cells(
    searches: DataFrame, points: DataFrame | StoredPoints, max_k: int, dimensions: int
) -> DataFrame:
    probes = searches.withColumn("groups", transform("cells", _cell_group_key)).drop(
        "cells", "language"
    )
    return nearest(probes, points, max_k, dimensions).withColumnRenamed(
        "point_id", "chunk_id"
    )


def _points(chunks: DataFrame, cell: Column) -> DataFrame:
    """Convert chunks to points searchable by either group key: cell ('7') or cell and language ('7=fr')."""
    group_keys = array_distinct(array(cell.cast("string"), _cell_group_key(cell)))
    return chunks.select(
        col("chunk_id").alias("point_id"), "embedding", group_keys.alias("groups")
    )


def _cell_group_key(cell: Column) -> Column:
    return concat_ws("=", cell.cast("string"), "language")
