"""Text chunking and caching, so that each distinct word in a batch is processed only once.

Texts are split into chunks wherever ASCII whitespace follows a non-whitespace character, so a chunk is usually one
word with its leading space. Words and runs of whitespace are never split.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stewardlake.llm.arrays import RaggedArray

MEMO_BYTES = 96 << 20

_CACHE_SCHEMA = pa.schema(
    {"chunk": pa.large_binary(), "translation": pa.large_binary()}
)
# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WIDE_SPACE_CODES = np.array(
    [int.from_bytes(chr(space).encode(), "big") for space in _WIDE_SPACES]
)


class Chunks(NamedTuple):
    """Dictionary-encoded texts: the distinct chunks, and one row of chunk indices per text."""

    distinct: pa.Array
    texts: RaggedArray


def cut(texts: pa.Array) -> Chunks:
    """Split texts into dictionary-encoded chunks. Texts must not be null."""
    data, offsets = RaggedArray.from_binary(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]

    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    prev_bytes = sum(
        data[np.maximum(after_non_ascii - lag, 0)].astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    is_boundary[
        after_non_ascii[
            np.isin(prev_bytes, _WIDE_SPACE_CODES)
            | np.isin(prev_bytes & 0xFFFF, _WIDE_SPACE_CODES)
        ]
    ] = False
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    dict_array = RaggedArray(data, boundaries).to_binary().dictionary_encode()
    return Chunks(
        dict_array.dictionary,
        RaggedArray(
            dict_array.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        ),
    )


class ChunkCache:
    """An Arrow-backed cache of per-chunk results, cleared once it exceeds `MEMO_BYTES`."""

    def __init__(self, dtype: str) -> None:
        self._dtype = dtype
        self._memo: list[pa.RecordBatch] = []

    def translate(
        self, texts: pa.Array, translate_chunks: Callable[[list[str]], RaggedArray]
    ) -> RaggedArray:
        """Map each text to the `dtype` values of its chunks, calling `translate_chunks` only for cache misses."""
        if sum(batch.nbytes for batch in self._memo) > MEMO_BYTES:
            self._memo = []
        distinct, (indices, offsets) = cut(texts)
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        positions = pc.index_in(cache["chunk"], distinct)
        cache_hits = positions.drop_null().to_numpy()
        results = cache["translation"].filter(positions.is_valid()).chunks
        if len(cache_misses := np.delete(np.arange(len(distinct)), cache_hits)):
            chunks = distinct.take(cache_misses)
            words = (
                chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
            results.append(translate_chunks(words).to_binary())
            self._memo.append(
                pa.record_batch([chunks, results[-1]], schema=_CACHE_SCHEMA)
            )

        chunk_to_row = np.argsort(np.append(cache_hits, cache_misses))
        ordered_results = (
            pa.chunked_array(results, pa.large_binary())
            .combine_chunks()
            .take(chunk_to_row[indices])
        )
        values, chunk_offsets = RaggedArray.from_binary(ordered_results, self._dtype)
        return RaggedArray(values, chunk_offsets[offsets])
