"""Simple-8b encoding of token ids: each word has a 4-bit selector and a 60-bit payload of equal-width codes.

A code is an id's index in a table sorted by frequency, so common ids take few bits. An id that occurs once is not worth
a table entry: it gets escape code 0 and is stored separately. Words never cross the boundary of a block of `BLOCK_IDS`
ids, and each block records its word and escape offsets, so any range can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stewardlake.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024

# For each selector, the number of codes in a word and their width in bits.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_ESCAPE = 0
_PAYLOAD_BITS = np.uint64(60)
_LARGEST_TABLED_ID = (1 << 22) - 1


class PackedIds(NamedTuple):
    """A Simple-8b encoded sequence of unsigned 32-bit ids."""

    words: np.ndarray
    word_offsets: np.ndarray
    table: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode a sequence of unsigned 32-bit ids."""
    table, codes = _frequency_codes(ids)
    selector_at = _best_selectors(codes)
    block_starts = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    # Each word starts where the previous one ends, so the scan is sequential but vectorized across blocks.
    is_word_start = np.zeros(len(ids), bool)
    positions = block_starts[:-1]
    ends = block_starts[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selector_at[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = selector_at[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= codes[word_starts + slot].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_indices] |= payload
    escaped = np.flatnonzero(codes == _ESCAPE)
    word_offsets = np.searchsorted(starts, block_starts)
    escape_offsets = np.searchsorted(escaped, block_starts)
    return PackedIds(words, word_offsets, table, ids[escaped], escape_offsets)


def unpack(packed: PackedIds, start: int, end: int) -> np.ndarray:
    """Return the ids at positions `[start, end)`, decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    codes = np.zeros(starts[-1], np.uint32)
    for selector in np.flatnonzero(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = words[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            codes[word_starts + slot] = (
                payload >> np.uint64(slot * width)
            ) & np.uint64((1 << width) - 1)
    ids = packed.table[codes]
    ids[codes == _ESCAPE] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[end_block]
    ]
    return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def _frequency_codes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code-to-id table and each id's code. Ids too large for the frequency array are also escaped."""
    clipped_ids = np.minimum(ids, _LARGEST_TABLED_ID + 1)
    frequency = np.bincount(clipped_ids)
    repeated_ids = np.flatnonzero(frequency[: _LARGEST_TABLED_ID + 1] > 1)
    ranked_ids = repeated_ids[np.argsort(-frequency[repeated_ids], kind="stable")]
    id_to_code = np.zeros(len(frequency), np.uint32)
    id_to_code[ranked_ids] = np.arange(1, len(ranked_ids) + 1)
    return np.append(0, ranked_ids).astype(np.uint32), id_to_code[clipped_ids]


def _best_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes without crossing a block boundary."""
    sentinel_width = int(WIDTHS.max()) + 1
    max_widths = np.full(
        (-(-len(codes) // BLOCK_IDS), BLOCK_IDS), sentinel_width, np.uint8
    )
    bit_lengths = np.frexp(np.arange(codes.max(initial=0) + 1))[1].astype(np.uint8)
    max_widths.reshape(-1)[: len(codes)] = bit_lengths[codes]

    # If a selector fits, so do all selectors with fewer, wider codes, so counting those that fit gives the best one.
    selectors = np.full(max_widths.shape, len(COUNTS), np.uint8)
    window_size = 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        if step := count - window_size:
            max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
            window_size = count
        selectors[:, : max_widths.shape[1]] -= max_widths <= width
    return selectors.reshape(-1)[: len(codes)]
