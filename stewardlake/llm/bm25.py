"""A BM25 inverted index that runs batches of threshold queries using block-max WAND.

Entries are partitioned into blocks, and each posting list stores its maximum impact per block. A shallow pass sums
those maxima and prunes blocks in which a query cannot reach the threshold. In the remaining blocks, WAND advances one
cursor per term from pivot to pivot, and scores an entry only when the cursors at or before it could reach the
threshold. Each step is vectorised across queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from stewardlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

# Impacts are quantised to integers so that bounds and scores sum without rounding error.
_FULL_SCORE = 1 << 20
_CELLS_PER_STEP = 1 << 19
_EXHAUSTED = np.iinfo(np.int32).max


class Hits(NamedTuple):
    """Search results as parallel arrays of query ids, entry ids and scores."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


class CollectionStats(NamedTuple):
    """Collection-wide entry count, mean entry length and per-term document frequency (`holders`)."""

    n_entries: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """A BM25 index over rows of term ids below `n_terms`. Duplicate terms in a query count once.

    Scores are normalised by the entry's score against itself, so one threshold works for entries of any length.
    When indexing a subset, pass `collection` statistics to get the same scores as an index of the full collection.
    """

    def __init__(
        self,
        entries: RaggedArray,
        n_terms: int,
        collection: CollectionStats | None = None,
    ) -> None:
        self._n_terms = n_terms
        self._n_entries = len(entries.lengths)
        self._n_blocks = -(-self._n_entries // BLOCK_ENTRIES)
        occurrences = entries.values.astype(
            np.int64
        ) * self._n_entries + lengths_to_row_indices(entries.lengths)
        self._postings, term_freq = np.unique(occurrences, return_counts=True)
        term, entry = np.divmod(self._postings, self._n_entries)

        self._list_lengths = np.bincount(term, minlength=n_terms)
        n_entries, mean_length, doc_freq = collection or (
            self._n_entries,
            entries.lengths.mean(),
            self._list_lengths,
        )
        idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * entries.lengths / mean_length)
        weight = idf[term] * term_freq * (K1 + 1) / (term_freq + length_norm[entry])
        self._impacts = np.ceil(
            _FULL_SCORE * weight / np.bincount(entry, weight)[entry]
        ).astype(np.int64)

        self._block_offsets = run_offsets(term, entry // BLOCK_ENTRIES)
        block_starts = self._block_offsets[:-1]
        self._blocks = entry[block_starts] // BLOCK_ENTRIES
        self._block_keys = term[block_starts] * self._n_blocks + self._blocks
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_offsets = lengths_to_offsets(
            np.bincount(term[block_starts], minlength=n_terms)
        )
        self._term_maxima = np.zeros(n_terms, np.int64)
        np.maximum.at(self._term_maxima, term, self._impacts)

    def search(self, query: np.ndarray, term: np.ndarray, min_score: float) -> Hits:
        """Return all hits scoring at least `min_score`. Queries are given as parallel arrays of query and term ids."""
        threshold = max(1, round(min_score * _FULL_SCORE))
        pairs = np.sort(query.astype(np.int64) * self._n_terms + term)
        query, term = np.divmod(pairs[run_offsets(pairs)[:-1]], self._n_terms)
        offsets = run_offsets(query)

        # The longest posting lists have the lowest impacts. Bound a few by their global maximum to skip block reads.
        terms_by_freq = np.argsort(-self._list_lengths, kind="stable")
        blocks_to_read = np.diff(self._term_offsets)
        blocks_to_read[
            terms_by_freq[self._term_maxima[terms_by_freq].cumsum() < threshold // 8]
        ] = 0

        results = [Hits(*np.zeros((3, 0), np.int64))]
        query_costs = (
            np.diff(lengths_to_offsets(blocks_to_read[term])[offsets]) + self._n_blocks
        )
        for query_slice in slice_by_size(query_costs, _CELLS_PER_STEP):
            batch_offsets = offsets[query_slice.start : query_slice.stop + 1]
            queries = RaggedArray(
                term[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            row, block = np.nonzero(
                self._block_bounds(queries, blocks_to_read) >= threshold
            )
            for candidate_slice in slice_by_size(queries.lengths[row], _CELLS_PER_STEP):
                hit_batches = self._wand(
                    queries, row[candidate_slice], block[candidate_slice], threshold
                )
                results += [
                    hits._replace(query=query[batch_offsets[hits.query]])
                    for hits in hit_batches
                ]
        query, entry, score = map(np.concatenate, zip(*results))
        return Hits(query, entry, np.minimum(score / _FULL_SCORE, 1.0))

    def best_score(
        self, query: np.ndarray, term: np.ndarray, entries: Iterable[int]
    ) -> float:
        """Return the maximum score of the given queries against a small set of `entries`, with no threshold."""
        query, term = np.divmod(
            np.unique(query.astype(np.int64) * self._n_terms + term), self._n_terms
        )
        best = 0.0
        for entry in entries:
            keys = term * self._n_entries + entry
            positions = np.minimum(
                np.searchsorted(self._postings, keys), len(self._postings) - 1
            )
            best = np.bincount(
                query, self._impacts[positions] * (self._postings[positions] == keys)
            ).max(initial=best)
        return min(best / _FULL_SCORE, 1.0)

    def _block_bounds(
        self, queries: RaggedArray, blocks_to_read: np.ndarray
    ) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        row = lengths_to_row_indices(queries.lengths)
        count = blocks_to_read[queries.values]
        n_rows = len(queries.lengths)
        block_idx = concat_ranges(self._term_offsets[queries.values], count)
        cells = np.repeat(row * self._n_blocks, count) + self._blocks[block_idx]
        bounds = np.bincount(
            cells, self._block_maxima[block_idx], n_rows * self._n_blocks
        ).reshape(n_rows, -1)
        return (
            bounds
            + np.bincount(
                row, self._term_maxima[queries.values] * (count == 0), n_rows
            )[:, None]
        )

    def _wand(
        self, queries: RaggedArray, row: np.ndarray, block: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Run WAND with one (query, block) pair per lane. Cursors index the postings and stop at their block's end."""
        lane = lengths_to_row_indices(queries.lengths[row])
        term = queries.values[concat_ranges(queries.offsets[row], queries.lengths[row])]
        keys = term * self._n_blocks + block[lane]
        block_idx = np.minimum(
            np.searchsorted(self._block_keys, keys), len(self._block_keys) - 1
        )
        lane, block_idx = (
            column[self._block_keys[block_idx] == keys] for column in (lane, block_idx)
        )
        cursor = self._block_offsets[block_idx]
        while len(lane):
            entry = self._postings[cursor] % self._n_entries
            order = np.argsort(lane * self._n_entries + entry, kind="stable")
            lane, block_idx, cursor, entry = (
                lane[order],
                block_idx[order],
                cursor[order],
                entry[order],
            )
            offsets = run_offsets(lane)
            lane_starts = offsets[:-1]
            n_cursors = np.diff(offsets)

            cum_bounds = lengths_to_offsets(self._block_maxima[block_idx])
            meets_threshold = (
                cum_bounds[1:] - np.repeat(cum_bounds[lane_starts], n_cursors)
                >= threshold
            )
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, entry, _EXHAUSTED), lane_starts
            )
            aligned = entry[lane_starts] == pivot
            score = np.add.reduceat(
                self._impacts[cursor] * (entry == np.repeat(pivot, n_cursors)),
                lane_starts,
            )
            is_hit = aligned & (score >= threshold)
            yield Hits(row[lane[lane_starts[is_hit]]], pivot[is_hit], score[is_hit])

            gap = np.repeat(pivot + aligned, n_cursors) - entry
            to_advance = np.flatnonzero(gap > 0)
            cursor[to_advance] = np.searchsorted(
                self._postings, self._postings[cursor[to_advance]] + gap[to_advance]
            )
            active = cursor < self._block_offsets[block_idx + 1]
            lane, block_idx, cursor = lane[active], block_idx[active], cursor[active]
