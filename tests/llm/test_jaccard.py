"""Tests that the parity-sketch join finds the same components as a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardlake.llm import jaccard, linking, queries
from stewardlake.llm.components import connected_components
from stewardlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from stewardlake.llm.runtime import ensure_stable_order, save
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
    replace_random_words,
)
from tests.support import create_df, read_records, records, collect_sorted_tuples


def generate_near_threshold_texts() -> list[str]:
    """Generate variant clusters, chains, pairs exactly at the threshold and across size bands, and templated texts."""
    shingle_counts = [(30, 40), (29, 39), (96, 128), (120, 160), (2, 3, 4)]
    texts = [
        generate_text(seed, 4 + num_shingles)
        for seed, counts in enumerate(shingle_counts, 1)
        for num_shingles in counts
    ]
    for seed, num_words in enumerate((20, 66, 135, 700), 10):
        base_text = generate_text(seed, num_words)
        texts += [
            replace_random_words(
                base_text, 1 + (variant % 6) * num_words // 150, variant
            )
            for variant in range(24)
        ]
    words = generate_text(20, 600).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 480, 12)]
    return texts + [
        f"{generate_text(30, 60)} {generate_text(100 + seed, 4 + seed % 14)}"
        for seed in range(40)
    ]


def test_components_match_brute_force(spark, as_if_skewed, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SIDE", 8)
    texts = [
        *generate_near_threshold_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(9, 40_000),
        generate_text(9, 39_000),
    ]
    random.Random(0).shuffle(texts)
    rows = assign_ids(texts, first=-20)
    rows += [rows[3], rows[3]]
    rows += [
        (2**60, generate_text(77, 50)),
        (2**60, generate_text(78, 50)),
        (900, generate_text(77, 50)),
        (901, generate_text(78, 50)),
    ]
    assert collect_sorted_tuples(
        jaccard_components(documents(spark, rows, clashing=True))
    ) == brute_force.find_jaccard_components(rows)


def test_sample_documents_match_brute_force(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_folder, "documents")
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_components(spark, sample_folder)
    ) == brute_force.find_jaccard_components(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, 0)),
        (None, text),
        (None, other_text),
        (1, None),
        (2, ""),
    ]
    deduplicated = records(drop_near_duplicates(documents(spark, rows, clashing=True)))
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == {
        (5, text),
        (None, other_text),
        (1, None),
        (2, ""),
    }
    assert len(deduplicated) == 4
    assert_other_columns_unchanged(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert records(jaccard_components(documents(spark, []))) == []


def test_ensure_stable_order_materialises_only_shuffled_input(spark):
    shuffled_df = documents(spark, assign_ids(EDGE_CASE_TEXTS))
    stable_df = ensure_stable_order(shuffled_df)
    assert stable_df.inputFiles() and collect_sorted_tuples(
        stable_df
    ) == collect_sorted_tuples(shuffled_df)
    assert (
        ensure_stable_order(stable_df.filter("doc_id > 1")).inputFiles()
        == stable_df.inputFiles()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([50, 60, 75, 90, 100]),
    st.integers(0, 1 << 30),
)
def test_sketch_overlap_of_similar_pair_exceeds_spare_counts(
    num_shared, split_fraction, percent, seed
):
    num_differing = num_shared * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 1 << 64, num_shared + num_differing, np.uint64
    )
    num_left_only = int(num_differing * split_fraction)
    config = SimilarityConfig(percent=percent)
    left_sketches, right_sketches = (
        list(config.sketches(np.sort(doc_hashes)))
        for doc_hashes in (hashes[: num_shared + num_left_only], hashes[num_left_only:])
    )
    assert any(
        len(np.intersect1d(a.parts, b.parts)) > max(a.spare, b.spare)
        for a in left_sketches
        for b in right_sketches
    )


def test_skewed_sketch_part_is_distributed_across_tasks():
    router = jaccard._PartRouter(tasks=16)
    batches_by_task = defaultdict(list)
    for batch_index, size in enumerate([50] * 200 + [2, 1]):
        router.hold(
            jaccard.Sketch(1001 * batch_index + n % size, np.array([5]), 0)
            for n in range(2 * size)
        )
        for task, *payload in zip(*next(router.parcels())):
            batches_by_task[task].append(
                pa.record_batch([[column] for column in payload], ["parts", "sketches"])
            )
    shared_counts = [
        len(next(jaccard._sift(iter(batches)))[0])
        for batches in batches_by_task.values()
    ]
    assert sum(shared_counts) == 10_003 and max(shared_counts) < 1000


def test_graph_contraction_matches_brute_force(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(100)] + [
        (-5, node) for node in range(200, 260)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [
        (500, 500)
    ]
    components_df = connected_components(
        save(create_df(spark, "a bigint, b bigint", edges)), max_links_per_task=40
    )
    assert dict(
        collect_sorted_tuples(components_df)
    ) == brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="50 to 100"):
        SimilarityConfig(percent=20)
