"""NumPy helpers for rows of unequal length, which tasks keep as one flat array and the offsets of the rows in it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class RaggedArray(NamedTuple):
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, strings: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> RaggedArray:
        """View Arrow strings or binaries, which must not be null, as rows of `dtype`."""
        _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Each row, as a view."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def to_binary(self) -> pa.Array:
        """The bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """The values of each row."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive rows of these lengths start, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    border = np.zeros(len(columns[0]) + 1, bool)
    border[0] = border[-1] = True
    for column in columns:
        border[1:-1] |= column[1:] != column[:-1]
    return border.nonzero()[0]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to at most `limit`; a larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def count_occurrences(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each value, how often it occurs and whether this is its first occurrence."""
    # A dictionary numbers the values in the order in which they first appear.
    codes = values.dictionary_encode().indices.to_numpy()
    return (
        np.bincount(codes)[codes],
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive unsigned values."""
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for place in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += values[place : place + count]
    return mix64(hashes)
