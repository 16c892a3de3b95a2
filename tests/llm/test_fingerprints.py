"""Tests that fingerprints depend only on the text and are similar for texts with a small edit distance."""

from __future__ import annotations

import random
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stewardlake.llm.fingerprints import (
    BITS,
    EditEmbedding,
    compare_texts,
    edit_distance_components,
    likeness,
    count_shared_bands,
    with_fingerprint,
    is_within_edit_distance,
)
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
    replace_random_words,
)
from tests.support import create_df, records, collect_sorted_tuples

EMBEDDING = EditEmbedding()


# All corrupted texts in this file are synthetic.
def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def alike(first: str, second: str) -> float:
    first_bits, second_bits = (
        int(fingerprint, 16) for fingerprint in EMBEDDING.fingerprints([first, second])
    )
    return max(0.0, 1 - 2 * (first_bits ^ second_bits).bit_count() / BITS)


def test_batch_fingerprints_match_individual_fingerprints():
    texts = [generate_text(seed, 1 + seed * 7) for seed in range(40)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert EMBEDDING.fingerprints(texts) == [
        EMBEDDING.fingerprints([text])[0] for text in texts
    ]


def test_similarity_decreases_with_edit_count():
    texts = [generate_text(seed, 600) for seed in range(30)]
    few_edits_score, many_edits_score = (
        mean(
            alike(text, apply_random_edits(text, num_edits, seed))
            for seed, text in enumerate(texts)
        )
        for num_edits in (2, 200)
    )
    unrelated_score = mean(map(alike, texts, texts[1:]))
    assert (
        few_edits_score > 0.9
        and few_edits_score > many_edits_score + 0.3
        and unrelated_score < 0.1
    )


def test_fingerprint_covers_entire_long_text():
    text = generate_text(1, 30_000)
    other_text = generate_text(2, 30_000)
    prefix_length = 2 * len(text) // 3
    assert (
        0.55
        < alike(text, text[:prefix_length] + other_text[: len(text) - prefix_length])
        < 0.8
    )


@settings(deadline=None, max_examples=300)
@given(st.text("ab😀", max_size=9), st.text("ab😀", max_size=9), st.integers(0, 9))
def test_edit_distance_check_matches_brute_force(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        edit_distance(first, second) <= max_edits
    )


def test_spark_columns_match_local_embedding(spark):
    rows = [*assign_ids(EDGE_CASE_TEXTS), (None, "x"), (4, "x")]
    actual = records(with_fingerprint(documents(spark, rows, clashing=True)))
    assert len(actual) == len(rows)
    assert all(
        [row["fingerprint"]] == EMBEDDING.fingerprints([row["text"] or ""])
        for row in actual
    )
    assert_other_columns_unchanged(actual, "fingerprint")
    assert records(with_fingerprint(documents(spark, []))) == []

    zeros = "0" * (BITS // 4)
    pairs_df = create_df(
        spark,
        "a string, b string",
        [(zeros, zeros), (zeros, "ff" + zeros[2:]), (zeros, "f" * len(zeros))],
    )
    scores_df = pairs_df.select(
        likeness(col("a"), col("b")), count_shared_bands(col("a"), col("b"))
    )
    assert collect_sorted_tuples(scores_df.toDF("likeness", "bands")) == [
        (0.0, 0),
        (1 - 16 / BITS, 15),
        (1.0, 16),
    ]


@pytest.mark.parametrize("max_edits", [16, None])
def test_flags_revisions_as_copies_only_within_edit_limit(spark, max_edits):
    text = generate_text(1, 2000)
    schema = "text string, revision string, result string"
    expected_by_pair = {
        (edge_case, edge_case): True for edge_case in EDGE_CASE_TEXTS
    } | {(None, ""): True, (text, None): False}
    edit_limit = max_edits or len(text) // 5
    expected_by_pair |= {
        (text, text[:-n] + "#" * n): n <= edit_limit
        for n in (16, 17, edit_limit, edit_limit + 1)
    }
    expected_by_pair |= {(text, generate_text(2, 2000)): False}
    rows = [(*pair, "kept") for pair in (*expected_by_pair, (None, ""))]
    actual = records(
        compare_texts(create_df(spark, schema, rows), ["revision"], max_edits)
    )
    assert len(actual) == len(rows)
    for row in actual:
        text_pair = [row["text"] or "", row["revision"] or ""]
        assert [
            row["fingerprint"],
            row["revision_fingerprint"],
        ] == EMBEDDING.fingerprints(text_pair)
        assert (row["near_revision"], row["result"]) == (alike(*text_pair), "kept")
        assert row["revision_is_copy"] == expected_by_pair[row["text"], row["revision"]]
    assert records(compare_texts(create_df(spark, schema, []), ["revision"])) == []


def test_empty_input_returns_no_components(spark):
    assert records(edit_distance_components(documents(spark, [], clashing=True))) == []


@pytest.mark.parametrize(
    ("max_edits", "too_many"), [(16, 30), (None, len(generate_text(0, 500)) // 4 + 1)]
)
def test_banding_finds_near_duplicates_and_verification_rejects_false_positives(
    spark, max_edits, too_many
):
    originals = [generate_text(seed, 500) for seed in range(40)]
    rows = assign_ids(originals) + assign_ids(
        (apply_random_edits(text, 2, seed) for seed, text in enumerate(originals)), 101
    )
    rows += [
        (201, originals[0] + "#" * too_many),
        (202, originals[1]),
        (202, originals[1]),
        (301, None),
        (302, ""),
    ]
    components_df = edit_distance_components(
        documents(spark, [*rows, (None, originals[2])]), max_edits
    )
    component_by_id = dict(
        collect_sorted_tuples(components_df, "doc_id", "component_id")
    )
    assert all(component_by_id[doc_id] == doc_id for doc_id in (*range(1, 41), 201))
    assert all(
        component_by_id[doc_id] in (doc_id, doc_id - 100) for doc_id in range(101, 141)
    )
    assert (
        mean(component_by_id[doc_id] == doc_id - 100 for doc_id in range(101, 141))
        >= 0.9
    )
    assert (component_by_id[202], component_by_id[302], component_by_id[None]) == (
        2,
        301,
        3,
    )


@pytest.mark.parametrize("seed", range(8))
def test_edit_distance_check_is_exact_for_long_texts(seed):
    text = generate_text(seed, 70)
    edited_text = apply_random_edits(text[20 * seed :], 5 + 25 * seed, seed)
    distance = edit_distance(text, edited_text)
    assert is_within_edit_distance(
        text, edited_text, distance
    ) and not is_within_edit_distance(edited_text, text, distance - 1)


def test_finds_near_duplicates_with_many_edits_or_truncated_prefix(spark):
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([200, 350, 1000, 3000, 20_000] * 2)
    ]
    copies = [
        replace_random_words(text, text.count(" ") // 40, 0) for text in texts[:5]
    ]
    copies += [apply_random_edits(text[len(text) // 7 :], 10, 0) for text in texts[5:]]
    comparison_df = compare_texts(
        create_df(spark, "text string, revision string", list(zip(texts, copies))),
        ["revision"],
    )
    assert collect_sorted_tuples(comparison_df, "revision_is_copy") == [(True,)] * 10
    components_df = edit_distance_components(
        documents(spark, assign_ids(texts) + assign_ids(copies, 101))
    )
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 100) for doc_id in (*range(1, 11), *range(101, 111))
    ]
