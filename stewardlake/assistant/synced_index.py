"""A vector index kept in sync with a knowledge base's inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stewardlake.assistant.questions import DEFAULT_TOP_K
from stewardlake.assistant.vector_index import CELLS, CENTROIDS, VectorIndex
from stewardlake.corpus.knowledge_base import VECTORS, KnowledgeBase
from stewardlake.operators.centres import MAX_CENTROIDS
from stewardlake.operators.salting import salted_join
from stewardlake.session import materialize
from stewardlake.sources.store import Change, Step, delete, replace

# Retrain the centroids once their target count, sqrt(chunk count), has grown by more than this factor.
REBUILD_GROWTH_FACTOR = 2


class SyncedIndex(VectorIndex):
    """A vector index that records the version of `base` with each commit and syncs before every search."""

    def __init__(
        self, base: KnowledgeBase, path: str, cells_searched: int | None = None
    ) -> None:
        super().__init__(base.spark, path, base.embedder.dimensions, cells_searched)
        self.base = base

    def catch_up(self) -> None:
        """Build the index, or apply the changes since the last synced version, in a single commit.

        An incremental sync reads only the changed vectors. Retrying after an interruption is idempotent.
        """
        snapshot = self.base.store.snapshot()
        step = Step(f"vectors of {snapshot.folder.path}", snapshot.version)
        synced_version = self.store.last_number(step.name)
        if synced_version == snapshot.version:
            return
        if self.store.has_done(step):
            raise RuntimeError(
                f"The index in {self.store.folder.path} is ahead of its knowledge base"
            )
        vectors = snapshot.read(VECTORS)
        if synced_version is None or self._is_outgrown(vectors):
            self.build(vectors, step=step)
        else:
            changes = snapshot.changes_since(VECTORS, synced_version)
            self.store.commit(
                *(
                    index_change
                    for change in changes
                    for index_change in self._mirrored(change)
                ),
                step=step,
            )

    def nearest(self, searches: DataFrame, max_k: int) -> DataFrame:
        """Sync the index, then return the approximate nearest neighbours for each search."""
        self.catch_up()
        return super().nearest(searches, max_k)

    def search_texts(
        self, questions: DataFrame, top_k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the hits from `search`, joined with each chunk's current `text`."""
        hits = materialize(self.search(questions, top_k))
        texts = self.base.vectors().select("chunk_id", "text")
        hits_with_text = salted_join(hits, texts, "chunk_id", row_id="question_id")
        return hits_with_text.select(
            "question_id", "hit_rank", "chunk_id", "text", "similarity_score"
        )

    def _is_outgrown(self, vectors: DataFrame) -> bool:
        centroid_count = self.store.read(CENTROIDS).count()
        return centroid_count < MAX_CENTROIDS and (
            centroid_count == 0
            or vectors.count() > REBUILD_GROWTH_FACTOR**2 * self.chunks_at_build()
        )

    def _mirrored(self, change: Change) -> list[Change]:
        if change.action == "delete":
            return [delete(CELLS, change.rows)]
        if change.action == "replace":
            return [replace(CELLS, self._filed(change.rows, self._centres()))]
        return self._additions(change.rows)
