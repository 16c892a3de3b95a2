"""Byte-level BPE encoding and decoding with NumPy matrices.

Pre-tokenized pieces are bucketed by length into padded matrices. On each pass, every row merges its leftmost
lowest-ranked pair, looks up the two new pairs in a hash table, and shifts the rest left. Finished rows are removed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from stewardlake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
)
from stewardlake.llm.chunks import ChunkCache
from stewardlake.llm.runtime import Columns, share, sanitize_text, with_computed_columns

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matrix merging is quadratic in row length, so the rare longer pieces use an equivalent heap-based merge.
MAX_MATRIX_ROW_LENGTH = 512

_MATRIX_CELLS = 1 << 18
_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of their concatenation."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:pos]] << 32 | ranks[token[pos:]], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        ]
        keys, merge_ranks = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merge_ranks[inserted]
            keys = keys[~inserted]
            merge_ranks = merge_ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum int32 if the merged token does not exist."""
        keys = (left.astype(np.int64) << 32 | right).reshape(-1)
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).astype(np.int64)


class BytePairCodec:
    """A BPE codec whose token ids are merge ranks. Special token strings are encoded as ordinary text."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
        )
        self._tokens = self._tokens.fill_null(_REPLACEMENT.encode())
        self._memo = ChunkCache("<i4")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Read a local rank file, with a base64 token and its rank on each line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as a row of token ids."""
        # Caching is only known to be safe for the default pattern, whose pieces never cross a chunk boundary.
        if self._pattern.pattern == SPLIT_PATTERN:
            return self._memo.translate(texts, self._encode_each)
        return self._encode_each(texts.to_pylist())

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        data, offsets = RaggedArray.from_binary(
            self._tokens.take(np.minimum(ids.values.view("<u4"), len(self._tokens) - 1))
        )
        return RaggedArray(data, offsets[ids.offsets])

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        pieces, text_offsets = [], [0]
        for text_pieces in self._split(texts):
            pieces += text_pieces
            text_offsets.append(len(pieces))
        dict_array = pa.array(pieces, pa.large_binary()).dictionary_encode()
        ids = RaggedArray.from_binary(
            self._encode_pieces(dict_array.dictionary)
            .to_binary()
            .take(dict_array.indices),
            "<i4",
        )
        return RaggedArray(ids.values, ids.offsets[text_offsets])

    def _split(self, texts: list[str]) -> Iterator[list[str]]:
        """Pre-tokenize texts. Letters and digits known to `regex` but not to tiktoken and Arrow count as symbols."""
        alnum_chars = pa.array(
            _LETTER_OR_DIGIT.findall("".join(set("".join(texts)))), pa.string()
        )
        unknown_chars = alnum_chars.filter(
            pc.invert(pc.utf8_is_alnum(alnum_chars))
        ).to_pylist()
        if not unknown_chars:
            return map(self._pattern.findall, texts)
        replacements = dict.fromkeys(map(ord, unknown_chars), _REPLACEMENT)
        finditer = self._pattern.finditer
        return (
            [
                text[slice(*match.span())]
                for match in finditer(text.translate(replacements))
            ]
            for text in texts
        )

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Encode each piece, writing its merged token ids in place over the start of its byte ids."""
        data, offsets = RaggedArray.from_binary(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        piece_ids = np.array(
            [
                self._ranks.get(piece, _EMPTY_SLOT)
                for piece in pieces.to_numpy(zero_copy_only=False)
            ],
            np.int32,
        )
        is_token = piece_ids != _EMPTY_SLOT
        ids[starts[is_token]], lengths[is_token] = piece_ids[is_token], 1

        counts = lengths.copy()
        for rows in _bucket_by_length(lengths):
            columns = np.arange(lengths[rows].max())
            matrix = np.full((len(rows), len(columns) + 1), _NO_MERGE, np.int32)
            matrix[:, :-1][columns < lengths[rows, None]] = ids[
                concat_ranges(starts[rows], lengths[rows])
            ]
            for finished, merged in self._merge_rows(rows, matrix):
                token_mask = merged != _NO_MERGE
                counts[finished] = token_mask.sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = merged[
                    token_mask
                ]
        for row in np.flatnonzero(lengths > MAX_MATRIX_ROW_LENGTH):
            merged = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return RaggedArray(
            ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def _merge_rows(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to each matrix row, yielding rows as they finish. The last column must be padding."""
        ranks = self._pairs.look_up(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks.min(axis=1)
            active = min_rank != _NO_MERGE
            yield rows[~active], ids[~active]
            rows = rows[active]
            ids = ids[active]
            ranks = ranks[active]
            pos = pos[active]
            min_rank = min_rank[active]

            prefix_mask = np.arange(ranks.shape[1]) <= pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            with_prev = np.flatnonzero(pos)
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos] = self._pairs.look_up(min_rank, ids[row_idx, pos + 1])
            ranks[with_prev, pos[with_prev] - 1] = self._pairs.look_up(
                ids[with_prev, pos[with_prev] - 1], min_rank[with_prev]
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        size = len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := next_pos[start]) < size:
                if (
                    rank := self._ranks.get(piece[start : next_pos[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, next_pos[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_pos[start] == middle and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = (
                    end,
                    _EMPTY_SLOT,
                    start,
                )
                push_candidate(prev_pos[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_pos[:size])
            if end != _EMPTY_SLOT
        ]


def encode_texts(
    documents: DataFrame,
    codec: BytePairCodec,
    *,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row, including duplicates, without a shuffle.

    Ids are returned as an array, or as little-endian int32 binary if `packed`. Null or empty text yields no tokens.
    `round_trip` also adds the `decode_ids` output, avoiding the memory cost of a second Python worker per task.
    """
    broadcast_codec = share(documents.sparkSession, codec)

    def encode(texts: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode(texts)
        decoded = [broadcast_codec.value.decode(ids).to_binary()] if round_trip else []
        return ids.to_binary() if packed else ids.to_lists(), ids.lengths, *decoded

    fields = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        + ", decoded binary" * round_trip
    )
    return with_computed_columns(documents, sanitize_text(text), fields, encode)


def decode_ids(
    documents: DataFrame, codec: BytePairCodec, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode an array or packed binary column of token ids into a new `decoded` column.

    The output is binary because a slice of ids may end mid-character. Null input decodes to empty bytes; null or
    out-of-vocabulary ids decode to U+FFFD.
    """
    broadcast_codec = share(documents.sparkSession, codec)
    packed = documents.select(ids).dtypes[0][1] == "binary"

    def decode(rows: pa.Array) -> Columns:
        if packed:
            token_ids = RaggedArray.from_binary(rows, "<i4")
        else:
            token_ids = RaggedArray(
                rows.flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(rows.value_lengths().to_numpy()),
            )
        return [broadcast_codec.value.decode(token_ids).to_binary()]

    source = (
        coalesce(ids, lit(b""))
        if packed
        else coalesce(col(ids).cast("array<int>"), array())
    )
    return with_computed_columns(documents, source, "decoded binary", decode)


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of piece indices for matrix merging. Lengths in a batch differ by less than a factor of two."""
    for power in range(1, MAX_MATRIX_ROW_LENGTH.bit_length()):
        width = 1 << power
        rows = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        batch_size = _MATRIX_CELLS // width
        yield from (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )
