"""Generate text embeddings with a caller-supplied model."""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from stewardlake.functions.batching import RefusalErrors, call_in_batches
from stewardlake.functions.vectors import DIMENSIONS, to_list_array, normalize_rows
from stewardlake.schemas import TEXT, VECTOR, struct

# Takes a batch of texts and returns one vector for each. It is sent to the executors, so it has to be picklable and
# should open connections or load weights lazily.
EmbeddingModel = Callable[[list[str]], Sequence[Sequence[float]]]

# An embedding is much larger than a short text, so tasks yield results in slices rather than buffer a whole batch.
_MAX_BUFFERED_TEXTS = 1024

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def hashed_words(texts: list[str]) -> np.ndarray:
    """Embed texts offline with signed feature hashing, so texts that share words get similar vectors."""
    counts = np.zeros((len(texts), DIMENSIONS))
    for row, text in zip(counts, texts):
        words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        row += np.bincount(hashes % DIMENSIONS, 1.0 - 2.0 * (hashes >> 31), DIMENSIONS)
        # Hash the full text to distinguish word orders. Its 0.5 weight cannot be cancelled by integer word counts.
        row[zlib.crc32(text.encode()) % DIMENSIONS] += 0.5
    return normalize_rows(counts)


@dataclass(frozen=True)
class Embedder:
    """An embedding model with its vector dimensions and batch size.

    `refusals` are the exceptions the model raises to reject an input; they fail only that text. Any other exception
    or a malformed vector fails the task. Once Spark exhausts its retries, the job fails and can be restarted.
    """

    model: EmbeddingModel = hashed_words
    dimensions: int = DIMENSIONS
    batch_size: int = 256
    refusals: RefusalErrors = ()

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add `embedding` and `error` columns. Both are null for null or empty text; rejected text gets an error."""

        @arrow_udf(struct(embedding=VECTOR, error=TEXT))
        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._embed_in_slices(batches)

        # Mark the UDF nondeterministic so Catalyst does not duplicate it and call the model twice.
        embedded = df.withColumn(
            "_result", embed_texts.asNondeterministic()(text_column)
        )
        return embedded.withColumns(
            {name: col(f"_result.{name}") for name in ("embedding", "error")}
        ).drop("_result")

    def _embed_in_slices(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_size = max(self.batch_size, _MAX_BUFFERED_TEXTS)
        for texts in batches:
            for start in range(0, len(texts), slice_size):
                yield self._embed_batch(texts[start : start + slice_size].to_pylist())

    def _embed_batch(self, texts: list[str | None]) -> pa.Array:
        unique_texts = list(dict.fromkeys(text for text in texts if text))
        outcomes = dict(
            zip(
                unique_texts,
                call_in_batches(
                    self.model, unique_texts, self.batch_size, self.refusals
                ),
            )
        )
        errors = [outcomes[text].error if text else None for text in texts]
        valid_indices = [i for i, text in enumerate(texts) if text and not errors[i]]
        matrix = self._checked([outcomes[texts[i]].result for i in valid_indices])
        embeddings = to_list_array(
            matrix, np.array(valid_indices, dtype=np.int64), len(texts)
        )
        return pa.StructArray.from_arrays(
            [embeddings, pa.array(errors, pa.string())], ["embedding", "error"]
        )

    def _checked(self, vectors: list[Sequence[float]]) -> np.ndarray:
        if all(len(vector) == self.dimensions for vector in vectors):
            matrix = np.array(vectors, np.float32).reshape(-1, self.dimensions)
            if np.isfinite(matrix).all() and matrix.any(axis=1).all():
                return matrix
        raise RuntimeError(
            f"The model must return {self.dimensions} finite numbers per text, not all zero"
        )
