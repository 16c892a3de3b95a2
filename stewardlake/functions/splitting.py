"""Cut a text into overlapping chunks at its most natural boundaries.

Where a chunk ends depends on where the one before it ended, which built-in functions cannot express. The helper
works on offsets, so a text is sliced once per chunk however finely it is divided.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from stewardlake.functions.text import WHITE_SPACE
from stewardlake.schemas import TEXT


@dataclass(frozen=True)
class Splitter:
    """Chunks of at most `size` code points that overlap by up to `overlap`.

    `separators` runs from the most natural boundary to the least: paragraph, line, sentence, word. Text that has
    none of them is cut between characters.
    """

    size: int = 512
    overlap: int = 50
    separators: tuple[str, ...] = ("\n\n", "\n", ". ", " ")

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "The overlap must be at least 0 and smaller than the chunk size"
            )

    def chunks(self, text: Column) -> Column:
        """The array of a text's chunks, in order; empty for null or blank text."""

        @arrow_udf(ArrayType(TEXT))
        def split_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.split(text or "") for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )

        return split_texts(text)

    def split(self, text: str) -> list[str]:
        """One text's chunks, stripped of outer white space and never empty."""
        stripped = (
            text[start:end].strip(WHITE_SPACE)
            for start, end in self._spans(text, 0, len(text), 0)
        )
        return [chunk for chunk in stripped if chunk]

    def _spans(
        self, text: str, start: int, end: int, level: int
    ) -> Iterator[tuple[int, int]]:
        """Cut text[start:end] before each separator of this level; pieces still too long go to the next level."""
        if level == len(self.separators):
            yield from self._windows(range(start, end + 1))
            return
        matches = re.compile(re.escape(self.separators[level])).finditer(
            text, start, end
        )
        cuts = [start]
        for cut in [
            *(match.start() for match in matches if match.start() > start),
            end,
        ]:
            if cut - cuts[-1] >= self.size:
                yield from self._windows(cuts)
                yield from self._spans(text, cuts[-1], cut, level + 1)
                cuts = []
            cuts.append(cut)
        yield from self._windows(cuts)

    def _windows(self, cuts: Sequence[int]) -> Iterator[tuple[int, int]]:
        """The widest spans between cuts; each steps back as far as the overlap and its own next piece allow."""
        first, last = 0, len(cuts) - 1
        while first < last:
            stop = bisect_right(cuts, cuts[first] + self.size) - 1
            yield cuts[first], cuts[stop]
            if stop == last:
                return
            first = bisect_left(
                cuts, max(cuts[stop] - self.overlap, cuts[stop + 1] - self.size)
            )
