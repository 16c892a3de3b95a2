"""Exact Jaccard similarity self-join on word shingles, using parity sketches and the pigeonhole principle.

Each shingle hash is XORed into one of the 64-bit parts of its document's sketch. Shared shingles cancel out, so the
number of parts that differ between two sketches is a lower bound on the size of the sets' symmetric difference. For a
similar pair that size is at most some `d`, so any `d + 1` parts of one sketch include a match in the other. Candidate
pairs are therefore generated by joining on each document's `d + 1` rarest parts, then verified on their shingle sets.

Sketches are only comparable if they have the same number of parts, so that number is fixed per size band. A document
near the lower bound of its band is also sketched for the band below. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from stewardlake.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    mix64,
    concat_ranges,
    run_offsets,
)
from stewardlake.llm.linking import with_components
from stewardlake.llm.runtime import (
    Columns,
    key_or_text_hash,
    split_batches,
    ensure_stable_order,
    map_batches,
    save,
    save_and_clean_up,
    sanitize_text,
    unique_column_name,
)
from stewardlake.llm.words import WORD_BLOCK_BYTES, tokenize_on_whitespace
from stewardlake.operators.lookups import write_bucketed
from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import get_shuffle_task_count

# Number of sketch parts a task holds in memory at once, at 16 bytes each.
PARTS_PER_TASK = 2_000_000

_MIN_SIZE_BAND = 5


class Sketch(NamedTuple):
    """Parity sketch of a shingle set for one size band. `spare` counts the parts beyond the pigeonhole minimum."""

    key: int
    parts: np.ndarray
    spare: int


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard matching settings: the shingle length (`words`) and the similarity threshold (`percent`)."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 50 to 100 percent"
            )

    def shingle_sets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Yield blocks of rows along with the sorted, distinct shingle hashes of each row's `text`."""
        for block in split_batches(batches, "text", WORD_BLOCK_BYTES):
            word_hashes, offsets = tokenize_on_whitespace(block["text"]).hashes()
            ngrams = hash_ngrams(word_hashes, self.words)
            shingle_sets = []
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                if end - start < self.words:
                    shingle_sets.append(
                        hash_ngrams(word_hashes[start:end], max(end - start, 1))
                    )
                else:
                    shingles = np.sort(ngrams[start : end - self.words + 1])
                    shingle_sets.append(shingles[run_offsets(shingles)[:-1]])
            yield block, shingle_sets

    def sketches(self, shingles: np.ndarray) -> Iterator[Sketch]:
        """Yield a sketch for each size band that could contain the smaller set of a matching pair.

        Pairs are compared in the band of their smaller set.
        """
        size = len(shingles)
        distance_percent = 100 - self.percent
        for band in (
            range(_size_band(-(-size * self.percent // 100)), _size_band(size) + 1)
            if size
            else ()
        ):
            max_match_size = (
                size * 100 // self.percent if band == _size_band(size) else 1 << band
            )
            min_parts = (size + max_match_size) * distance_percent // (
                100 + self.percent
            ) + 1
            # Use more than twice the maximum required number of parts so that frequent ones can be skipped.
            n_parts = (9 * distance_percent << band) // (4 * self.percent) + 1
            part_indices = (shingles >> np.uint64(32)) * np.uint64(
                n_parts
            ) >> np.uint64(32)
            starts = run_offsets(part_indices)[:-1]
            parts = np.bitwise_xor.reduceat(shingles, starts)
            if len(parts) < min_parts:
                empty_indices = np.setdiff1d(
                    np.arange(min_parts, dtype=np.uint64), part_indices
                )[: min_parts - len(parts)]
                parts = np.append(parts, mix64(empty_indices))
            key = xxhash.xxh3_64_intdigest(shingles, seed=band) - (1 << 63)
            yield Sketch(
                key, (parts + np.uint64(band)).view(np.int64), len(parts) - min_parts
            )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check exact Jaccard similarity against the threshold, given the bytes of two arrays of distinct shingles."""
        merged = np.sort(np.concatenate([left, right]).view(np.uint64))
        return (
            np.count_nonzero(merged[1:] == merged[:-1]) * (100 + self.percent)
            >= len(merged) * self.percent
        )


def jaccard_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns one row per input row with `key`, `n_shingles` and `component_id` (the smallest key in the component).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length produces one
    shingle. A null text or one with no words produces none and matches nothing. The threshold is inclusive.

    Rows with the same key are treated as one document with the matches of all its texts. Rows with a null key are
    identified by a text hash of at least 2^62, which becomes the `component_id` only if no row in the component has a key.
    """
    components = _cluster_documents(documents, similarity, key, text)
    return components.select(
        when(col("has_key"), col("id")).alias(key), "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest key in each `jaccard_components` component.

    All columns are preserved. Ties on the key are broken by the lowest text hash.
    """
    id_counts = (
        _cluster_documents(documents, similarity, key, text)
        .groupBy("id", "component_id")
        .count()
    )
    id_column = unique_column_name(documents, "id")
    duplicate_ids = id_counts.filter("id != component_id OR count > 1")
    duplicate_ids = save(
        duplicate_ids.selectExpr(f"id AS {id_column}", "id = component_id AS stays")
    )
    join_condition = key_or_text_hash(key, text) == col(id_column)
    unique_rows = documents.join(
        duplicate_ids.select(id_column), join_condition, "left_anti"
    )
    if duplicate_ids.filter("stays").isEmpty():
        return unique_rows
    tied_rows = documents.join(
        duplicate_ids.filter("stays").select(id_column), join_condition, "left_semi"
    )
    deduplicated = tied_rows.groupBy(key_or_text_hash(key, text)).agg(
        min_by(struct("*"), xxhash64(text)).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    id_columns = key_or_text_hash(key, text).alias("id"), col(key).isNotNull().alias(
        "has_key"
    )

    def build_components() -> DataFrame:
        # A frequent part's target partition depends on the preceding rows, so row order must be stable across task retries.
        texts = ensure_stable_order(
            documents.select(*id_columns, sanitize_text(text).alias("text"))
        )
        summaries = save(_summarize_shingle_sets(texts, similarity))
        # Collapse identical sets into one node so duplicates add no downstream work. Empty sets remain separate nodes.
        distinct_sets = summaries.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "sketches"
        )
        distinct_sets = distinct_sets.agg(F.min("id").alias("node"))
        postings = save(
            _select_rarest_parts(
                _find_shared_parts(texts, summaries, similarity), distinct_sets
            )
        )
        candidates = texts.join(
            save(postings.select(col("node").alias("id")).distinct()), "id", "left_semi"
        )
        document_nodes = salted_join(
            summaries,
            distinct_sets.select("digest", "node"),
            "digest",
            "left",
            row_id="id",
        )
        document_nodes = document_nodes.select(
            "id", "has_key", "n_shingles", coalesce("node", "id").alias("node")
        )
        return with_components(
            document_nodes,
            postings,
            _build_profiles(candidates, similarity),
            similarity.holds,
        )

    return save_and_clean_up(documents.sparkSession, build_components)


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, shingle_sets in similarity.shingle_sets(batches):
            sketches = [
                [
                    (key, len(parts), spare)
                    for key, parts, spare in similarity.sketches(hashes)
                ]
                for hashes in shingle_sets
            ]
            digests = [xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets]
            yield block["id"], block["has_key"], list(
                map(len, shingle_sets)
            ), digests, sketches

    sketch_type = "struct<sketch: bigint, n_parts: int, spare: int>"
    schema = f"id bigint, has_key boolean, n_shingles bigint, digest string, sketches array<{sketch_type}>"
    return map_batches(texts, schema, summarize_batches)


def _find_shared_parts(
    texts: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (sketch, part) rows for parts that occur in more than one sketch.

    Most parts are unique. To filter them out cheaply, parts are shuffled as packed arrays, one per target partition.
    """
    total_parts = (
        summaries.select(inline("sketches")).agg(F.sum("n_parts")).first()[0] or 0
    )
    tasks = max(
        get_shuffle_task_count(texts.sparkSession), -(-total_parts // PARTS_PER_TASK)
    )

    def route_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        router = _PartRouter(tasks)
        for _, shingle_sets in similarity.shingle_sets(batches):
            if router.hold(
                sketch
                for shingles in shingle_sets
                for sketch in similarity.sketches(shingles)
            ):
                yield from router.parcels()
        yield from router.parcels()

    packed_parts = map_batches(
        texts.select("text"), "task int, parts binary, sketches binary", route_parts
    )
    return map_batches(
        packed_parts.repartitionById(tasks, "task"), "sketch bigint, part bigint", _sift
    )


class _PartRouter:
    """Partitions sketch parts by value to co-locate equal parts, salting frequent ones to avoid skew.

    The first time a part occurs at least four times in one buffer, two copies go to its unsalted partition to match any
    single occurrence from elsewhere. The remaining copies are salted, since they still match each other in whichever
    partition they are sent to. Duplicate sketches are emitted only once.
    """

    def __init__(self, tasks: int) -> None:
        self._tasks = tasks
        self._held: dict[int, np.ndarray] = {}
        self._dealt: set[int] = set()
        self._common = np.zeros(0, np.int64)

    def hold(self, sketches: Iterable[Sketch]) -> bool:
        """Buffer sketches and return whether the buffer is full."""
        self._held.update(
            (sketch.key, sketch.parts)
            for sketch in sketches
            if sketch.key not in self._dealt
        )
        return sum(map(len, self._held.values())) >= PARTS_PER_TASK // 2

    def parcels(self) -> Iterator[Columns]:
        """Flush the buffer as (task, parts, sketches) rows. Yields nothing if the buffer is empty."""
        buffered, self._held = self._held, {}
        if not buffered:
            return
        if len(self._dealt) + len(self._common) > PARTS_PER_TASK // 2:
            self._dealt, self._common = set(), self._common[:0]
        self._dealt.update(buffered)
        parts = np.concatenate(list(buffered.values()))
        sketch_keys = np.repeat(
            np.array(list(buffered), np.int64),
            [len(sketch_parts) for sketch_parts in buffered.values()],
        )
        task_ids = parts % self._tasks
        salted_indices = self._surplus_copies(parts)
        task_ids[salted_indices] = (
            parts[salted_indices] ^ sketch_keys[0]
        ) % self._tasks
        order = np.argsort(
            task_ids.astype(np.min_scalar_type(self._tasks)), kind="stable"
        )
        offsets = run_offsets(task_ids[order])
        yield task_ids[order[offsets[:-1]]], *(
            RaggedArray(column[order], offsets).to_binary()
            for column in (parts, sketch_keys)
        )

    def _surplus_copies(self, parts: np.ndarray) -> np.ndarray:
        order = np.argsort(parts)
        offsets = run_offsets(parts[order])
        duplicate_runs = np.flatnonzero(np.diff(offsets) > 1)
        starts = offsets[duplicate_runs]
        ends = offsets[duplicate_runs + 1]
        values = parts[order[starts]]
        was_frequent = np.isin(values, self._common, assume_unique=True)
        is_frequent = ends - starts >= 4
        self._common = np.append(self._common, values[is_frequent & ~was_frequent])
        starts = np.where(was_frequent, starts, np.where(is_frequent, starts + 2, ends))
        return order[concat_ranges(starts, ends - starts)]


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if not (partition_batches := list(batches)):
        return
    parts, sketch_keys = (
        np.concatenate(
            [
                RaggedArray.from_binary(batch[name], np.int64).values
                for batch in partition_batches
            ]
        )
        for name in ("parts", "sketches")
    )

    def is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
        run_lengths = np.diff(run_offsets(sorted_values))
        return np.repeat(run_lengths > 1, run_lengths)

    indices = np.argsort(parts)
    indices = indices[is_duplicated(parts[indices])]
    indices = indices[np.lexsort((sketch_keys[indices], parts[indices]))]
    indices = indices[run_offsets(parts[indices], sketch_keys[indices])[:-1]]
    indices = indices[is_duplicated(parts[indices])]
    indices = indices[np.argsort(sketch_keys[indices])]
    yield sketch_keys[indices], parts[indices]


def _select_rarest_parts(
    shared_parts: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Build postings for `with_components` from each sketch's shared parts, excluding its `spare` most frequent ones."""
    parts_by_sketch = shared_parts.groupBy("sketch").agg(
        array_distinct(collect_list("part")).alias("parts")
    )
    sketches = distinct_sets.selectExpr(
        "node", "8 * n_shingles AS n_bytes", "inline(sketches)"
    )
    # A sketch with at most `spare` shared parts has too many unique parts to match any other sketch.
    candidates = parts_by_sketch.join(sketches, "sketch").filter("size(parts) > spare")
    uniqueness_score = floor(10_000 * (1 - F.size("parts") / col("n_parts")))
    parts = (
        save(candidates.withColumn("remoteness", uniqueness_score))
        .withColumn("bucket", explode("parts"))
        .drop("parts")
    )
    frequencies = (
        parts.groupBy("bucket")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    parts_with_frequency = salted_join(parts, frequencies, "bucket", row_id="sketch")
    frequency_rank = row_number().over(
        Window.partitionBy("sketch").orderBy(desc("frequency"), "bucket")
    )
    rarest_parts = parts_with_frequency.withColumn("place", frequency_rank).filter(
        "place > spare"
    )
    return rarest_parts.select("bucket", "node", "n_bytes", "remoteness")


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each candidate's shingle set and a dense parity sketch in which each shingle flips one bit.

    The output is bucketed by node so that each comparison pass can read it without a shuffle.
    """
    slack_per_shingle = (100 - similarity.percent) / (100 + similarity.percent)

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, shingle_sets in similarity.shingle_sets(batches):
            slacks = [
                len(shingles) * slack_per_shingle + 0.001 for shingles in shingle_sets
            ]
            yield block["id"], [shingles.tobytes() for shingles in shingle_sets], list(
                map(_parity_bits, shingle_sets)
            ), slacks

    schema = "node bigint, content binary, sketch binary, slack double"
    n_buckets = get_shuffle_task_count(texts.sparkSession)
    distinct_texts = texts.select("id", "text").distinct().repartition(n_buckets, "id")
    return write_bucketed(
        map_batches(distinct_texts, schema, compute_profiles), "node", n_buckets
    )


def _parity_bits(shingles: np.ndarray) -> bytes:
    n_bits = 8 << _size_band(len(shingles))
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def _size_band(size: int) -> int:
    """Return the band `b` such that 2^(b-1) < size <= 2^b, with a minimum of `_MIN_SIZE_BAND`."""
    return max((size - 1).bit_length(), _MIN_SIZE_BAND)
