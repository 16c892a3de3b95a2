"""Vectorized word tokenization and hashing for a batch of texts, with no per-word Python overhead."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stewardlake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Small blocks keep the per-character arrays in the CPU cache.
WORD_BLOCK_BYTES = 1 << 20

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedWords(NamedTuple):
    """Word `i` is `characters[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        width = self.characters.itemsize
        padded = np.append(self.characters.view(np.uint8), np.zeros(8, np.uint8))
        lanes = np.ndarray(len(self.characters) + 1, "<u8", padded, strides=width)
        sizes = (self.ends - self.starts) * width
        hashes = mix64(
            lanes[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        counts = (sizes[long_words] - 1) // 8
        word = np.repeat(long_words, counts)
        lane = concat_ranges(1, counts)
        tail_lanes = (
            lanes[self.starts[word] + lane * (8 // width)]
            & _LOW_BYTES[np.minimum(sizes[word] - 8 * lane, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_lanes + lane.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts)[:-1],
        )
        return RaggedArray(mix64(hashes), self.offsets)


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedWords:
    """Lowercase A-Z and split the bytes of each text on ASCII whitespace."""
    data, offsets = RaggedArray.from_binary(pc.ascii_lower(texts))
    return _runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), cuts=offsets
    )


def tokenize_casefolded(
    texts: pa.Array, word_class: str, single_char_class: str | None = None
) -> TokenizedWords:
    """Split case-folded text into runs of `word_class` code points; any in `single_char_class` is a separate word."""
    casefolded = [text.casefold() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(text) for text in casefolded])
    alphabet = np.flatnonzero(np.bincount(code_points, minlength=1)).tolist()

    def build_class_mask(character_class: str) -> np.ndarray:
        matches = regex.compile(character_class).match
        table = np.zeros(max(alphabet, default=0) + 1, bool)
        table[[code_point for code_point in alphabet if matches(chr(code_point))]] = (
            True
        )
        return (
            table.take(code_points) if table.any() else np.zeros(len(code_points), bool)
        )

    single_char_starts = (
        np.flatnonzero(build_class_mask(single_char_class))
        if single_char_class
        else offsets[:0]
    )
    return _runs(
        code_points,
        offsets,
        build_class_mask(word_class),
        cuts=np.concatenate([offsets, single_char_starts, single_char_starts + 1]),
    )


def _runs(
    characters: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, cuts: np.ndarray
) -> TokenizedWords:
    continues_word = np.zeros(len(characters) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[cuts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return TokenizedWords(
        characters,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
