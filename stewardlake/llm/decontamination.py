"""Detect benchmark contamination in training documents.

Questions and answers are indexed for BM25 in windows of at most `STRIDE` words. Each document is split into passages
of twice that length with 50% overlap, so a copied window is always fully contained in one passage. Each passage is a
query; the retrieved items are then verified against the full document by question and answer overlap. Long verbatim
runs are looked up by n-gram hash, since a run that spans two windows may score low in both. Matching ignores case and
punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, sort_array, struct

from stewardlake.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from stewardlake.llm.bm25 import Bm25Index, CollectionStats
from stewardlake.llm.runtime import (
    Columns,
    map_batches,
    save,
    share,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from stewardlake.llm.side_tables import collect_in_chunks
from stewardlake.llm.words import WORD_BLOCK_BYTES, tokenize_casefolded

STRIDE = 32
NGRAM_SIZE = 5
MAX_INDEX_BYTES = 8 << 20

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
# In scripts written without spaces, each character counts as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

# Maps the sorted word hashes of one benchmark shard to their statistics across the full benchmark.
StatsProvider = Callable[[np.ndarray], CollectionStats]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked into a document.

    At least one passage must reach `min_score`, normalised by the item window's score against itself. The word 5-grams
    shared by the item and document must then cover `min_overlap` of the question, the answer or both combined, and at
    least `min_words` of its words. Shorter matches could be coincidental, so shorter items are never flagged.

    An item is also flagged if the document contains `min_run` consecutive words of it, regardless of score or overlap.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    min_words: int = 8
    min_run: int = 13


class Leak(NamedTuple):
    """A leaked item with its best score and overlap ratios. The ratio is null for an empty question or answer."""

    item_id: object
    score: float
    question_overlap: float | None
    answer_overlap: float | None


class _BenchmarkItem(NamedTuple):
    item_id: object
    words: np.ndarray
    question_words: int


class BenchmarkIndex:
    """A search index of (item_id, question, answer) rows. The answer defaults to the last quarter of the question."""

    def __init__(
        self,
        items: pa.Table,
        rule: LeakRule,
        stats_provider: StatsProvider | None = None,
    ) -> None:
        self._rule = rule
        self._items = [
            item
            for item in _read_items(items)
            if len(item.words) >= max(rule.min_words, 1)
        ]
        windows_by_item = [_split_into_windows(item, rule) for item in self._items]
        self._item_of_entry = lengths_to_row_indices(
            np.array([len(windows) for windows in windows_by_item], np.int64)
        )
        if entries := [window for windows in windows_by_item for window in windows]:
            vocabulary, terms = np.unique(np.concatenate(entries), return_inverse=True)
            self._vocabulary = pd.Index(vocabulary)
            rows = RaggedArray(
                terms, lengths_to_offsets([len(entry) for entry in entries])
            )
            self._index = Bm25Index(
                rows,
                len(vocabulary),
                stats_provider(vocabulary) if stats_provider else None,
            )
            runs_by_item = [
                np.unique(hash_ngrams(item.words, rule.min_run)) for item in self._items
            ]
            hashes, run_idx = np.unique(
                np.concatenate(runs_by_item), return_inverse=True
            )
            item_idx = lengths_to_row_indices(
                np.array([len(runs) for runs in runs_by_item])
            )
            self._runs = pd.Index(hashes)
            self._items_of_run = RaggedArray(
                item_idx[run_idx.argsort()], lengths_to_offsets(np.bincount(run_idx))
            )

    def leaks(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the leaked benchmark items for each text."""
        results: list[list[Leak]] = [[] for _ in range(len(texts))]
        if not self._items:
            return results
        words = _hash_words(texts)
        doc_idx, item_idx, scores = self._retrieve(words)
        offsets = run_offsets(doc_idx).tolist()
        for start, end in zip(offsets, offsets[1:]):
            doc_words = words.values[
                words.offsets[doc_idx[start]] : words.offsets[doc_idx[start] + 1]
            ]
            doc_ngrams = np.sort(hash_ngrams(doc_words, NGRAM_SIZE))
            matches = (
                self._verify(
                    self._items[item_idx[hit]], scores[hit], doc_words, doc_ngrams
                )
                for hit in range(start, end)
            )
            results[doc_idx[start]] = [leak for leak in matches if leak]
        return results

    def _retrieve(
        self, words: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (document, item, best score) candidates matched by BM25 or a verbatim run, sorted by document."""
        n_strides = -(-words.lengths // STRIDE)
        terms = self._vocabulary.get_indexer(words.values)
        in_vocab = np.flatnonzero(terms >= 0)
        doc_idx = lengths_to_row_indices(words.lengths)[in_vocab]
        stride = concat_ranges(0, words.lengths)[in_vocab] // STRIDE
        stride_id = lengths_to_offsets(n_strides)[doc_idx] + stride
        term = terms[in_vocab]
        # Each stride starts a passage, unless it is the last of several, and also belongs to the previous passage.
        in_current = stride < np.maximum(n_strides - 1, 1)[doc_idx]
        in_prev = stride > 0
        passage = np.append(stride_id[in_current], stride_id[in_prev] - 1)
        term = np.append(term[in_current], term[in_prev])
        hits = self._index.search(passage, term, self._rule.min_score)

        doc_idx = lengths_to_row_indices(n_strides)[hits.query]
        item_idx = self._item_of_entry[hits.entry]
        pair_keys = doc_idx * len(self._items) + item_idx
        scores = hits.score
        if len(run_only_keys := np.setdiff1d(self._sharing_runs(words), pair_keys)):
            rows = list(RaggedArray(terms, words.offsets).rows())
            run_scores = [
                self._best_score(rows[doc], item)
                for doc, item in zip(*np.divmod(run_only_keys, len(self._items)))
            ]
            pair_keys = np.append(pair_keys, run_only_keys)
            scores = np.append(scores, run_scores)
        order = np.lexsort((-scores, pair_keys))
        best_idx = order[run_offsets(pair_keys[order])[:-1]]
        return *np.divmod(pair_keys[best_idx], len(self._items)), scores[best_idx]

    def _sharing_runs(self, words: RaggedArray) -> np.ndarray:
        """Return the pairs sharing `min_run` consecutive words, encoded as `doc_idx * n_items + item_idx`."""
        run_idx = self._runs.get_indexer(hash_ngrams(words.values, self._rule.min_run))
        start = np.flatnonzero(run_idx >= 0)
        doc_idx = np.searchsorted(words.offsets, start, "right") - 1
        within_doc = start + self._rule.min_run <= words.offsets[doc_idx + 1]
        doc_idx, run_idx = np.unique(
            [doc_idx[within_doc], run_idx[start[within_doc]]], axis=1
        )
        items, offsets = self._items_of_run
        counts = offsets[run_idx + 1] - offsets[run_idx]
        return (
            np.repeat(doc_idx, counts) * len(self._items)
            + items[concat_ranges(offsets[run_idx], counts)]
        )

    def _best_score(self, terms: np.ndarray, item_idx: int) -> float:
        """Return an item's best score across the passages of one document, with no threshold."""
        in_vocab = np.flatnonzero(terms >= 0)
        passage = np.append(in_vocab // STRIDE, in_vocab // STRIDE + 1)
        term = np.tile(terms[in_vocab], 2)
        return self._index.best_score(
            passage,
            term,
            range(*np.searchsorted(self._item_of_entry, [item_idx, item_idx + 1])),
        )

    def _verify(
        self,
        item: _BenchmarkItem,
        score: float,
        doc_words: np.ndarray,
        doc_ngrams: np.ndarray,
    ) -> Leak | None:
        ngrams = hash_ngrams(item.words, NGRAM_SIZE)
        match_starts = np.flatnonzero(
            np.searchsorted(doc_ngrams, ngrams, "left")
            < np.searchsorted(doc_ngrams, ngrams, "right")
        )
        if not len(match_starts):
            return None
        covered = np.zeros(len(item.words), bool)
        covered[match_starts[:, None] + np.arange(NGRAM_SIZE)] = True
        question_mask, answer_mask = np.split(covered, [item.question_words])
        for mask, part_words in zip(
            (question_mask, answer_mask), np.split(item.words, [item.question_words])
        ):
            if 0 < (size := len(mask)) < NGRAM_SIZE:
                mask |= hash_ngrams(part_words, size)[0] in hash_ngrams(doc_words, size)
        rule = self._rule
        masks = (question_mask, answer_mask, covered)
        is_covered = any(
            mask.sum() >= max(rule.min_words, rule.min_overlap * len(mask))
            for mask in masks
        )
        if (
            not is_covered
            and not np.isin(
                *(hash_ngrams(words, rule.min_run) for words in (item.words, doc_words))
            ).any()
        ):
            return None
        return Leak(
            item.item_id,
            score,
            *(
                mask.mean() if len(mask) else None
                for mask in (question_mask, answer_mask)
            ),
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add `leaks` (sorted `Leak` records) and a `contaminated` flag to every row, without shuffling the documents.

    Without an `answer` column, each item is treated as a completion task whose last quarter is the answer. Null texts,
    questions and answers are treated as empty. Duplicate documents are kept, and duplicate items count once. Thresholds
    are inclusive. A benchmark larger than `max_index_bytes` is indexed and broadcast in shards, with one pass over the
    documents per shard. All shards use global term statistics, so sharding does not affect the results.
    """
    text_cols = {"question": question} | ({"answer": answer} if answer else {})
    items = benchmark.select(
        col(item_id).alias("item_id"),
        *(sanitize_text(text_cols[name]).alias(name) for name in text_cols),
    )
    metric_fields = ", ".join(f"{name}: double" for name in Leak._fields[1:])
    leaks_type = f"array<struct<item_id: {items.dtypes[0][1]}, {metric_fields}>>"

    leaks_col = unique_column_name(documents, "so_far")
    shard_col = unique_column_name(documents, "found")
    result_df = documents.withColumn(leaks_col, array().cast(leaks_type))
    for shard_id, index in enumerate(_build_indexes(items, rule, max_index_bytes)):
        result_df = _search_index(
            save(result_df) if shard_id else result_df,
            text,
            index,
            f"{shard_col} {leaks_type}",
        )
        result_df = result_df.withColumn(leaks_col, concat(leaks_col, shard_col)).drop(
            shard_col
        )
    return result_df.withColumns(
        {"leaks": sort_array(leaks_col), "contaminated": F.size(leaks_col) > 0}
    ).drop(leaks_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by `find_leaks` and return the rest unchanged."""
    wrapped_df = documents.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        find_leaks(wrapped_df, benchmark, **options)
        .where(~col("contaminated"))
        .select("row.*")
    )


def _build_indexes(
    items: DataFrame, rule: LeakRule, max_bytes: int
) -> Iterator[BenchmarkIndex]:
    shards = collect_in_chunks(items, max_bytes)
    first_shards = list(islice(shards, 2))
    stats_provider = (
        _build_stats_provider(items, rule) if len(first_shards) > 1 else None
    )
    return (
        BenchmarkIndex(shard.sort_by("item_id"), rule, stats_provider)
        for shard in chain(first_shards, shards)
    )


def _build_stats_provider(items: DataFrame, rule: LeakRule) -> StatsProvider:
    """Compute window statistics once over all distinct items. Term counts are collected one shard at a time."""

    def extract_window_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            windows = [
                window
                for item in _read_items(pa.table(batch))
                for window in _split_into_windows(item, rule)
            ]
            yield [len(window) for window in windows], [
                np.unique(window).view(np.int64) for window in windows
            ]

    entries = save(
        map_batches(
            items.distinct(), "length bigint, terms array<bigint>", extract_window_terms
        )
    )
    n_entries, n_words = entries.agg(count("*"), F.sum("length")).first()
    doc_freqs = save(
        entries.select(explode("terms").alias("term")).groupBy("term").count()
    )

    def get_stats(vocabulary: np.ndarray) -> CollectionStats:
        vocab_df = items.sparkSession.createDataFrame(
            pa.table({"term": vocabulary.view(np.int64)})
        )
        term_stats = doc_freqs.join(vocab_df, "term", "left_semi").toArrow()
        order = term_stats["term"].to_numpy().view(np.uint64).argsort()
        return CollectionStats(
            n_entries, n_words / n_entries, term_stats["count"].to_numpy()[order]
        )

    return get_stats


def _search_index(
    documents: DataFrame, text: str, index: BenchmarkIndex, field: str
) -> DataFrame:
    broadcast = share(documents.sparkSession, index)
    return with_computed_columns(
        documents,
        sanitize_text(text),
        field,
        lambda texts: [broadcast.value.leaks(texts)],
        WORD_BLOCK_BYTES,
    )


def _read_items(items: pa.Table) -> Iterator[_BenchmarkItem]:
    item_ids = items["item_id"].to_pylist()
    questions = _hash_words(items["question"]).rows()
    if "answer" not in items.column_names:
        return (
            _BenchmarkItem(item_id, words, len(words) - len(words) // 4)
            for item_id, words in zip(item_ids, questions)
        )
    rows = zip(item_ids, questions, _hash_words(items["answer"]).rows())
    return (
        _BenchmarkItem(item_id, np.append(question, answer), len(question))
        for item_id, question, answer in rows
    )


def _split_into_windows(item: _BenchmarkItem, rule: LeakRule) -> list[np.ndarray]:
    """Split the question and answer separately. If either is too short to be flagged alone, split the full item too."""
    min_words = max(rule.min_words, 1)
    parts = np.split(item.words, [item.question_words])
    if any(0 < len(part) < min_words for part in parts):
        parts.append(item.words)
    return [
        window
        for part in parts
        if len(part) >= min_words
        for window in np.array_split(part, -(-len(part) // STRIDE))
    ]


def _hash_words(texts: pa.Array) -> RaggedArray:
    return tokenize_casefolded(texts, _WORD_CHARACTERS, _UNSPACED).hashes()
