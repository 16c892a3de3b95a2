"""Telling usable embeddings from broken ones, and moving batches of them between Arrow and NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, array_min, greatest, lit

DIMENSIONS = 768

_ROWS_PER_SUM = 128


def is_valid_embedding(embedding: Column, dimensions: int = DIMENSIONS) -> Column:
    """A filter for the embeddings that have `dimensions` finite numbers, not all zero."""
    largest = greatest(array_max(embedding), -array_min(embedding))
    # `array_contains` is null for an array with a null in it, so this drops those too.
    only_numbers = ~array_contains(embedding, lit(float("nan")).cast("float"))
    return (
        (F.size(embedding) == dimensions)
        & only_numbers
        & (largest > 0)
        & (largest < float("inf"))
    )


def filter_valid_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """The same filter inside a task: the row numbers of the usable embeddings, and their matrix."""
    rows = np.flatnonzero(
        np.asarray(pc.list_value_length(embeddings).fill_null(0)) == dimensions
    )
    complete = embeddings if len(rows) == len(embeddings) else embeddings.take(rows)
    matrix = np.asarray(pc.list_flatten(complete)).reshape(len(rows), dimensions)
    usable = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return (rows, matrix) if usable.all() else (rows[usable], matrix[usable])


def lengths(matrix: np.ndarray) -> np.ndarray:
    """The Euclidean length of each row, in double precision, to which only a few rows are widened at a time."""
    squares = np.empty(len(matrix))
    for start in range(0, len(matrix), _ROWS_PER_SUM):
        part = slice(start, start + _ROWS_PER_SUM)
        squares[part] = np.square(matrix[part], dtype=np.float64).sum(axis=1)
    return np.sqrt(squares)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, in single precision."""
    return np.divide(
        matrix, lengths(matrix)[:, None], out=np.empty(matrix.shape, dtype=np.float32)
    )


def to_list_array(matrix: np.ndarray, rows: np.ndarray, size: int) -> pa.Array:
    """An Arrow array of `size` lists that holds the matrix at the ascending positions `rows`, and null elsewhere."""
    present = np.zeros(size, dtype=bool)
    present[rows] = True
    offsets = np.concatenate([[0], np.cumsum(present)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(matrix.ravel()), mask=pa.array(~present)
    )
