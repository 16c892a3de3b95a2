"""Text fingerprints whose Hamming distance approximates edit distance.

Implements the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). A random walk over the text emits the current
character at each step, and a random bit determined by the step and character decides whether to advance. All texts use
the same random bits. After an edit, two walks diverge until they resynchronize and emit the same output again, so `k`
edits change about k^2 steps. A fingerprint stores one bit per sampled step across several walks.

Walks that diverge too far may never resynchronize, so fingerprints alone miss many near-duplicates. Candidate generation
therefore also uses anchors: character n-grams selected by MinHash, which are independent of position in the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    col,
    concat,
    conv,
    greatest,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from stewardlake.llm.arrays import GOLDEN_GAMMA, hash_ngrams, mix64, lengths_to_offsets
from stewardlake.llm.linking import with_components
from stewardlake.llm.runtime import (
    Columns,
    key_or_text_hash,
    save,
    save_and_clean_up,
    share,
    sanitize_text,
    with_computed_columns,
)
from stewardlake.operators.salting import salted_join

NUM_WALKS = 2
BITS_PER_WALK = 256
BITS = NUM_WALKS * BITS_PER_WALK
BAND_BITS = 32
# Near-duplicates may differ by this fraction of the longer text's length, or `MIN_EDIT_BUDGET` edits if that is larger.
EDIT_BUDGET_RATIO = 0.2
MIN_EDIT_BUDGET = 16
ANCHOR_CHARACTERS = 12
ANCHORS_PER_BAND = 3
ANCHOR_BANDS = 48

# The random bit sequence repeats after this many steps.
_PERIOD = 1 << 11
_SYMBOLS = 251
_JUMPS = 64
_MAX_WALK_LENGTH = 1 << 40
# Below this many active texts, a plain Python loop is faster than vectorized operations.
_MIN_VECTORIZED_BATCH = 16
_BLOCK_BYTES = 24 << 20
_NGRAMS_PER_STEP = 2048
_COLUMNS_PER_STEP = 128
# Narrowing the diagonal strip of the distance matrix below this many edits gives no speedup.
_MIN_STRIP_WIDTH = 512


class EditEmbedding:
    """Seeded CGK embedding. Fingerprints are only comparable if they were computed with the same seed."""

    def __init__(self, seed: int = 0) -> None:
        def random_uint64(stream_id: int, *shape: int) -> np.ndarray:
            stream_seed = mix64(np.array([3 * seed + stream_id + 1], np.uint64))
            return mix64(
                np.arange(np.prod(shape), dtype=np.uint64) * GOLDEN_GAMMA + stream_seed
            ).reshape(shape)

        # Precompute dwell times: the number of steps a walk spends on a symbol, by arrival step.
        stay_mask = (
            random_uint64(0, _SYMBOLS, NUM_WALKS, _PERIOD) & np.uint64(1)
        ).astype(bool)
        self._dwell = np.ones(stay_mask.shape, np.uint8)
        waiting_mask = stay_mask
        while waiting_mask.any():
            self._dwell += waiting_mask
            waiting_mask = stay_mask & np.roll(waiting_mask, -1, axis=2)

        # As in jump consistent hashing, each bit samples its last jump position within the walk. Sampling is
        # uniform for any walk length, and walks of similar length sample mostly the same steps.
        uniform_samples = (
            (random_uint64(1, BITS, _JUMPS) >> np.uint64(11)) + np.uint64(1)
        ) / 2.0**53
        self._jumps = np.zeros((BITS, _JUMPS), np.int64)
        for jump in range(1, _JUMPS):
            self._jumps[:, jump] = np.minimum(
                (self._jumps[:, jump - 1] + 1) / uniform_samples[:, jump],
                _MAX_WALK_LENGTH,
            )
        self._salts = random_uint64(2, NUM_WALKS, BITS_PER_WALK)

    def fingerprints(self, texts: list[str]) -> list[str]:
        """Return the hex fingerprint of each text. Duplicate texts are processed only once."""
        distinct_texts = sorted(set(texts) - {""}, key=len, reverse=True)
        fingerprint_by_text = {
            "": "0" * (BITS // 4),
            **dict(zip(distinct_texts, self._sample(distinct_texts))),
        }
        return [fingerprint_by_text[text] for text in texts]

    def _sample(self, texts: list[str]) -> Iterator[str]:
        """Yield a fingerprint per text. Texts must be non-empty and sorted by descending length."""
        dwell, offsets = self._walk(texts)
        bit_indices = np.arange(BITS).reshape(NUM_WALKS, BITS_PER_WALK)
        # Flatten all jump positions into one sorted array so a single search finds the sampled step for every bit.
        jumps = (
            self._jumps + 2 * _MAX_WALK_LENGTH * bit_indices.reshape(-1, 1)
        ).reshape(-1)
        for text_idx, text in enumerate(texts):
            characters = _code_points(text)
            end_steps = dwell.take(
                offsets[: len(characters)] + text_idx, axis=1
            ).cumsum(axis=1, dtype=np.int64)
            steps = self._jumps.take(
                jumps.searchsorted(
                    end_steps[:, -1:] + 2 * _MAX_WALK_LENGTH * bit_indices
                )
                - 1
            )
            positions = np.array(
                [
                    end_steps[walk].searchsorted(steps[walk], "right")
                    for walk in range(NUM_WALKS)
                ]
            )
            # Hash each character with its predecessor, since single characters match by chance too often.
            bigrams = (
                characters[np.maximum(positions - 1, 0)].astype(np.uint64)
                << np.uint64(32)
                | characters[positions]
            )
            bits = mix64(
                steps.view(np.uint64) * GOLDEN_GAMMA + bigrams + self._salts
            ) & np.uint64(1)
            yield np.packbits(bits.astype(np.uint8)).tobytes().hex()

    def _walk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Run the random walks over a batch of texts sorted by descending length.

        Returns `(dwell, offsets)`, where character `i` of text `t` takes `dwell[:, offsets[i] + t]` steps.
        """
        lengths = np.array([len(text) for text in texts])
        active_counts = len(texts) - np.searchsorted(
            lengths[::-1], np.arange(lengths[0]), "right"
        )
        offsets = lengths_to_offsets(active_counts)
        symbols = np.empty(offsets[-1], np.uint8)
        for text_idx, text in enumerate(texts):
            symbols[offsets[: len(text)] + text_idx] = _code_points(text) % _SYMBOLS

        dwell = np.empty((NUM_WALKS, len(symbols)), np.uint8)
        steps = np.zeros((NUM_WALKS, len(texts)), np.int64)
        table_offsets = (
            np.arange(_SYMBOLS) * NUM_WALKS + np.arange(NUM_WALKS)[:, None]
        ) * _PERIOD
        vectorized_length = int(
            np.count_nonzero(active_counts >= _MIN_VECTORIZED_BATCH)
        )
        for start, end in zip(
            offsets[:vectorized_length].tolist(),
            offsets[1 : vectorized_length + 1].tolist(),
        ):
            if end - start < steps.shape[1]:
                steps = steps[:, : end - start].copy()
            dwell[:, start:end] = increments = self._dwell.take(
                table_offsets.take(symbols[start:end], axis=1) + steps
            )
            steps += increments
            steps &= _PERIOD - 1

        for text_idx in np.flatnonzero(lengths > vectorized_length):
            tail_indices = offsets[vectorized_length : lengths[text_idx]] + text_idx
            for walk in range(NUM_WALKS):
                dwell[walk, tail_indices] = self._walk_alone(
                    symbols[tail_indices].tobytes(), walk, int(steps[walk, text_idx])
                )
        return dwell, offsets

    def _walk_alone(self, symbols: bytes, walk: int, step: int) -> np.ndarray:
        dwell_tables = [row.data for row in self._dwell[:, walk]]
        dwell = bytearray()
        for symbol in symbols:
            dwell.append(increment := dwell_tables[symbol][step])
            step = (step + increment) % _PERIOD
        return np.frombuffer(dwell, np.uint8)


def with_fingerprint(
    documents: DataFrame,
    *,
    text: str = "text",
    name: str = "fingerprint",
    seed: int = 0,
) -> DataFrame:
    """Add a column with the hex fingerprint of the full text. Preserves duplicate rows and does not shuffle.

    Identical texts have identical fingerprints. Null and empty texts get an all-zero fingerprint.
    """
    shared_embedding = share(documents.sparkSession, EditEmbedding(seed))

    def compute_fingerprints(texts: pa.Array) -> list[list[str]]:
        return [shared_embedding.value.fingerprints(texts.to_pylist())]

    return with_computed_columns(
        documents,
        sanitize_text(text),
        f"`{name}` string",
        compute_fingerprints,
        _BLOCK_BYTES,
    )


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    max_edits: int | None = None,
    *,
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Compare the text column with `other_columns` (e.g. revisions) row by row, without a shuffle.

    Adds `fingerprint` and, for each column NAME in `other_columns`: `NAME_fingerprint`, `near_NAME` (the `likeness`
    score) and `NAME_is_copy` (the exact `is_within_edit_distance` result, independent of the fingerprints). Null texts
    are treated as empty, and duplicate rows are preserved.
    """
    shared_embedding = share(df.sparkSession, EditEmbedding(seed))

    def compare_block(block: pa.StructArray) -> Columns:
        base_texts, *other_texts = columns = [
            column.to_pylist() for column in block.flatten()
        ]
        fingerprints = np.array(
            shared_embedding.value.fingerprints(
                [value for column in columns for value in column]
            )
        )
        is_duplicate = [
            [
                is_within_edit_distance(a, b, max_edits)
                for a, b in zip(base_texts, values)
            ]
            for values in other_texts
        ]
        return *fingerprints.reshape(len(columns), -1).tolist(), *is_duplicate

    texts = struct(
        *(
            sanitize_text(name).alias(f"text_{i}")
            for i, name in enumerate([text, *other_columns])
        )
    )
    fields = [
        "fingerprint string",
        *(f"`{name}_fingerprint` string" for name in other_columns),
    ]
    fields += [f"`{name}_is_copy` boolean" for name in other_columns]
    similarities = {
        f"near_{name}": likeness(col("fingerprint"), col(f"`{name}_fingerprint`"))
        for name in other_columns
    }
    return with_computed_columns(
        df, texts, ", ".join(fields), compare_block, _BLOCK_BYTES
    ).withColumns(similarities)


def bands(fingerprint: Column) -> Column:
    """Split a fingerprint into integer LSH bands of `BAND_BITS` bits each."""
    digits = BAND_BITS // 4
    starts = sequence(lit(1), lit(BITS // 4), lit(digits))
    return transform(
        starts,
        lambda start: conv(substring(fingerprint, start, digits), 16, 10).cast(
            "bigint"
        ),
    )


def count_shared_bands(left: Column, right: Column) -> Column:
    """Count the matching bands of two fingerprints. One match makes their texts a candidate pair."""
    return size(array_remove(_xor_bands(left, right).cast("array<boolean>"), True))


def likeness(left: Column, right: Column) -> Column:
    """Estimate similarity from two fingerprints as the fraction of matching walk steps, from 0 to 1."""
    hamming_distance = aggregate(
        _xor_bands(left, right), lit(0), lambda acc, band: acc + bit_count(band)
    )
    # Where the walks differ, half of the bits still match by chance.
    return greatest(lit(0.0), 1 - 2 * hamming_distance / BITS)


def compute_anchor_bands(texts: list[str], seed: int = 0) -> list[np.ndarray]:
    """Return `ANCHOR_BANDS` LSH band hashes per text, each combining `ANCHORS_PER_BAND` character n-gram MinHashes."""
    salts = np.arange(
        ANCHOR_BANDS * ANCHORS_PER_BAND, dtype=np.uint64
    ) * GOLDEN_GAMMA + mix64(np.array([seed + 1], np.uint64))
    multipliers = mix64(salts).astype(np.uint32)[:, None] | np.uint32(1)
    minhashes = np.empty((len(texts), len(multipliers)), np.uint64)
    for row, text in enumerate(texts):
        ngrams = hash_ngrams(
            _code_points(text), min(len(text), ANCHOR_CHARACTERS)
        ).astype(np.uint32)
        chunks = np.split(
            ngrams, range(_NGRAMS_PER_STEP, len(ngrams), _NGRAMS_PER_STEP)
        )
        minhashes[row] = np.min(
            [(multipliers * chunk).min(axis=1) for chunk in chunks], axis=0
        )
    return list(
        mix64(minhashes + salts)
        .reshape(-1, ANCHOR_BANDS, ANCHORS_PER_BAND)
        .sum(axis=2)
        .view(np.int64)
    )


def edit_distance_components(
    documents: DataFrame,
    max_edits: int | None = None,
    *,
    min_likeness: float = 0.0,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by edit distance.

    Returns one row per input row with `key`, `fingerprint` and `component_id` (the smallest key in the component).

    Two texts are linked if they share a fingerprint or anchor band, meet `min_likeness`, and pass
    `is_within_edit_distance`. There are no false positives, and identical texts (including null and empty ones) are
    always linked. A pair can be missed if its edits leave few n-grams of length `ANCHOR_CHARACTERS` intact. Rows with
    the same key are treated as one document. Rows with a null key are identified by a text hash of at least 2^62.
    """
    texts = documents.select(
        key_or_text_hash(key, text).alias("id"),
        col(key).alias("key"),
        sanitize_text(text).alias("text"),
    )

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        return is_within_edit_distance(
            left.tobytes().decode(), right.tobytes().decode(), max_edits
        )

    def compute_anchors(block: pa.Array) -> Columns:
        return [compute_anchor_bands(block.to_pylist(), seed)]

    def build_components() -> DataFrame:
        hashed = texts.withColumns(
            {"digest": md5("text"), "n_bytes": octet_length("text").cast("bigint")}
        )
        with_anchors = with_computed_columns(
            hashed, col("text"), "anchors array<bigint>", compute_anchors
        )
        signatures = save(with_fingerprint(with_anchors, seed=seed).drop("text"))
        by_digest = signatures.groupBy("digest", "n_bytes", "fingerprint", "anchors")
        nodes = save(by_digest.agg(F.min("id").alias("node")))
        signatures = signatures.drop("anchors")
        banded = nodes.select(
            "node", "n_bytes", posexplode(concat(bands(col("fingerprint")), "anchors"))
        )
        postings = save(
            banded.selectExpr(
                "xxhash64(pos, col) AS bucket", "node", "n_bytes", "0 AS remoteness"
            )
        )
        shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
        postings = save(
            salted_join(postings, shared_buckets, "bucket", "left_semi", row_id="node")
        )

        candidates = nodes.join(postings.select("node").distinct(), "node")
        profiles = candidates.join(
            hashed.selectExpr("id AS node", "digest", "text"), ["node", "digest"]
        ).distinct()
        profiles = profiles.select(
            "node",
            col("text").cast("binary").alias("content"),
            unhex("fingerprint").alias("sketch"),
            lit(
                (1 - min_likeness) * BITS / 4 + 0.001 if min_likeness > 0 else BITS / 2
            ).alias("slack"),
        )
        document_nodes = salted_join(
            signatures, nodes.select("digest", "node"), "digest", row_id="id"
        ).drop("digest")
        return with_components(document_nodes, postings, save(profiles), is_match)

    return save_and_clean_up(documents.sparkSession, build_components).select(
        col("key").alias(key), "fingerprint", "component_id"
    )


def edit_budget(n_chars: int) -> int:
    """Return the maximum edit distance between near-duplicates whose longer text has `n_chars` characters."""
    return max(MIN_EDIT_BUDGET, int(EDIT_BUDGET_RATIO * n_chars))


def is_within_edit_distance(
    left: str, right: str, max_edits: int | None = None
) -> bool:
    """Return whether the edit distance is at most `max_edits` (default: the `edit_budget` of the longer text)."""
    left, right = sorted((left, right), key=len)
    budget = edit_budget(len(right)) if max_edits is None else max_edits
    if len(right) - len(left) > budget:
        return False
    shorter, longer = _code_points(left), _code_points(right)
    prefix_len = _common_prefix_length(shorter, longer)
    suffix_len = _common_prefix_length(
        shorter[prefix_len:][::-1], longer[prefix_len:][::-1]
    )
    shorter, longer = (
        shorter[prefix_len : len(shorter) - suffix_len],
        longer[prefix_len : len(longer) - suffix_len],
    )
    if len(longer) <= budget:
        return True
    # Try smaller limits first so the cost for long near-duplicates scales with the actual distance, not the budget.
    limits = [budget]
    while limits[-1] // 8 >= _MIN_STRIP_WIDTH:
        limits.append(limits[-1] // 8)
    return any(
        _myers_within_distance(shorter, longer, limit)
        for limit in reversed(limits)
        if limit >= len(longer) - len(shorter)
    )


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    return int(np.append(shorter != longer[: len(shorter)], True).argmax())


def _myers_within_distance(
    rows: np.ndarray, columns: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance is at most `max_edits`, using Myers' bit-parallel algorithm (1999).

    Only the diagonal strip of the distance matrix reachable within `max_edits` is computed. In the current column,
    `distance` is the value at row `top`. The bit vectors `v_pos` and `v_neg` mark the rows from there to `bottom` with
    a vertical delta of +1 and -1 respectively. Requires `len(rows) <= len(columns)`.
    """
    length_diff = len(columns) - len(rows)
    margin = (max_edits - length_diff) // 2
    top = bottom = distance = v_pos = v_neg = 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            distance
            + (v_pos & prefix_mask).bit_count()
            - (v_neg & prefix_mask).bit_count()
        )

    for start in range(0, len(columns), _COLUMNS_PER_STEP):
        characters = columns[start : start + _COLUMNS_PER_STEP].tolist()
        end = start + len(characters)
        new_top = max(0, start - length_diff - margin)
        new_bottom = min(len(rows), end + margin)
        v_pos |= (1 << new_bottom - top) - (1 << bottom - top)
        distance, v_pos, v_neg = (
            distance_at(new_top),
            v_pos >> new_top - top,
            v_neg >> new_top - top,
        )
        top, bottom, strip_mask = new_top, new_bottom, (1 << new_bottom - new_top) - 1

        symbols = list(set(characters))
        packed_matches = np.packbits(
            np.array(symbols, rows.dtype)[:, None] == rows[top:bottom],
            axis=1,
            bitorder="little",
        )
        match_masks = {
            symbol: int.from_bytes(bits.tobytes(), "little")
            for symbol, bits in zip(symbols, packed_matches)
        }
        for character in characters:
            match_or_neg = match_masks[character] | v_neg
            diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
            h_pos = (v_neg | (diag_zero | v_pos) ^ strip_mask) << 1 | 1
            v_pos, v_neg = (v_pos & diag_zero) << 1 | (
                diag_zero | h_pos
            ) ^ strip_mask, h_pos & diag_zero
        distance, v_pos, v_neg = (
            distance + len(characters),
            v_pos & strip_mask,
            v_neg & strip_mask,
        )
        # Exit early: values never decrease along the diagonal that ends in the last cell of the matrix.
        if end >= length_diff and distance_at(end - length_diff) > max_edits:
            return False
    return True


def _xor_bands(left: Column, right: Column) -> Column:
    return zip_with(bands(left), bands(right), lambda x, y: x.bitwiseXOR(y))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
