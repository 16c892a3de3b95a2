"""Tests that substring deduplication matches a brute-force count of every sliding window."""

from __future__ import annotations

import hashlib
import random
import weakref

import numpy as np
import pytest
from pyspark.sql.functions import col

from stewardlake.llm import queries, repeats, suffix_index
from stewardlake.llm.repeats import remove_duplicate_substrings
from stewardlake.llm.suffix_index import SuffixIndex, substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
    replace_random_words,
)
from tests.support import (
    get_executed_plan,
    create_df,
    read_records,
    records,
    collect_sorted_tuples,
)


def generate_texts_with_repeats(min_length: int) -> list[str | None]:
    rng = random.Random(min_length)
    passage = generate_text(1, 400)
    near_threshold_texts = [
        passage[500 * extra :][: min_length - 1 + extra] for extra in range(3)
    ]
    texts = [f"{i}{text}{i}" for i, text in enumerate(near_threshold_texts * 2)]
    text_to_split = generate_text(2, 100)[:min_length]
    texts += [
        text_to_split[: min_length // 2],
        text_to_split[min_length // 2 :],
        text_to_split,
        "z" * min_length,
        "y" * (min_length + 1),
        "é" * min_length,
    ]
    texts += [
        replace_random_words(generate_text(3, 300), 1 + seed % 9, seed)
        for seed in range(20)
    ]
    texts += [
        generate_text(50 + seed, 40)
        + generate_text(4, 80)[: rng.randint(min_length // 2, 2 * min_length)]
        for seed in range(40)
    ]
    return [
        *texts,
        generate_text(5, 50_000) + generate_text(5, 100),
        generate_text(6, 60) * 3,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(("size", "batches"), [(200, 3), (17, 1)])
def test_removed_spans_match_brute_force(
    spark, as_if_skewed, monkeypatch, size, batches
):
    monkeypatch.setattr(repeats, "MAX_RUNS_PER_GROUP", 8)
    rows = assign_ids(generate_texts_with_repeats(size))
    rows += [
        (7, generate_text(70, 90)),
        (None, generate_text(71, 90)),
        (None, generate_text(72, 90)),
        *[(900, generate_text(73, 90))] * 2,
    ]
    texts = [text for _, text in rows]
    expected = dict(zip(texts, brute_force.remove_duplicate_spans(texts, size)))
    actual = records(
        remove_duplicate_substrings(
            documents(spark, rows, clashing=True), size, batches=batches
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept"],
        ) == expected[row["text"]]
    assert_other_columns_unchanged(actual, "kept")


def test_sample_documents_match_brute_force(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.001")
    rows = read_records(folder, "documents")
    expected = [
        (
            row["doc_id"],
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for row, (spans, deduplicated) in zip(
            rows, brute_force.remove_duplicate_spans([row["text"] for row in rows], 200)
        )
        for num_bytes in [len(row["text"].encode())]
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, folder)) == sorted(
        expected
    )


def test_substrings_does_not_retain_input_buffer():
    data = np.arange(10, dtype=np.uint8)
    data_ref = weakref.ref(data)
    assert substrings(data, np.array([1, 8]), np.array([1, 2])).to_pylist() == [
        b"\x01",
        b"\x08\x09",
    ]
    del data
    assert data_ref() is None


def test_empty_input_returns_no_rows(spark):
    assert records(remove_duplicate_substrings(documents(spark, []), batches=1)) == []


def test_index_compacts_equal_size_levels_and_matches_earlier_suffixes(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        suffix_index, "save", lambda df: plans.append(get_executed_plan(df)) or df
    )
    index = SuffixIndex(spark, buckets=2)
    suffixes_df = create_df(
        spark, "id bigint, prefix binary", [(n, bytes([n % 4])) for n in range(5)]
    )
    matches = [
        collect_sorted_tuples(index.add(suffixes_df.filter(col("id") == n)), "id")
        for n in range(5)
    ]
    assert matches == [[], [], [], [], [(0,), (4,)]]
    assert [level.batches for level in index.levels] == [4, 1]
    assert not any("Exchange" in plan for plan in plans)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffix_level")
    ]
