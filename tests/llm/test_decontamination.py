"""Test that block-max WAND matches exhaustive scoring and verification distinguishes leaks from vocabulary overlap."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from stewardlake.llm import queries
from stewardlake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from stewardlake.llm.bm25 import K1, B, Bm25Index
from stewardlake.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
    replace_random_words,
)
from tests.support import create_df, read_records, records, collect_sorted_tuples

# Synthetic questions and answers.
BENCHMARK_ITEMS = [
    (n, generate_text(1000 + n, 20 + 15 * n), generate_text(2000 + n, 2 + 4 * n))
    for n in range(8)
]
BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def compute_brute_force_scores(
    entries: list[list[int]], query_terms: list[list[int]]
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    scores = {}
    for entry_index, entry in enumerate(entries):
        norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            term: math.log1p(
                (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            * (K1 + 1)
            / (tf + norm)
            for term, tf in Counter(entry).items()
        }
        for query_index, terms in enumerate(query_terms):
            scores[query_index, entry_index] = sum(
                weights.get(term, 0) for term in set(terms)
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize("min_score", [0.05, 0.3, 0.6, 0.95])
def test_wand_matches_exhaustive_scoring(min_score):
    rng = random.Random(min_score)
    rows = [
        rng.choices(range(90), [1 / (n + 1) for n in range(90)], k=rng.randint(1, 40))
        for _ in range(250)
    ]
    entries, query_terms = rows[:101], rows[90:]
    index = Bm25Index(
        RaggedArray(
            np.concatenate(entries), lengths_to_offsets(list(map(len, entries)))
        ),
        90,
    )
    hits = index.search(
        lengths_to_row_indices(np.array(list(map(len, query_terms)))),
        np.concatenate(query_terms),
        min_score,
    )
    actual = dict(zip(zip(hits.query.tolist(), hits.entry.tolist()), hits.score))
    assert len(actual) == len(hits.score) > 0
    for pair, score in compute_brute_force_scores(entries, query_terms).items():
        if abs(score - min_score) > 1e-4:
            assert actual.get(pair) == (
                pytest.approx(score, abs=1e-4) if score > min_score else None
            )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 4000])
def test_detects_leaks_across_offsets_and_text_variants(spark, max_index_bytes):
    _, question, answer = BENCHMARK_ITEMS[3]
    reordered_question = " ".join(sorted(question.split()))
    expected = {
        f"{generate_text(n, n)} {question}\n{answer} {generate_text(n + 1, 70 - n)}": [
            3
        ]
        for n in range(70)
    }
    expected |= {
        question.upper().replace(" ", "!! "): [3],
        replace_random_words(question, 4, 0): [3],
        f"{generate_text(1, 30_000)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[0][2]}": [
            0
        ],
        f"{BENCHMARK_ITEMS[7][2]} and {BENCHMARK_ITEMS[1][1]}": [1, 7],
        reordered_question: [],
        " ".join(question.split()[:7]): [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[3],
            (None, None, None),
            (9, "", "x"),
            (10, "ab ab", None),
        ],
    )
    documents_df = documents(
        spark,
        [*assign_ids(expected), (None, reordered_question), (None, reordered_question)],
        clashing=True,
    )
    actual = records(
        find_leaks(
            documents_df, benchmark_df, answer="answer", max_index_bytes=max_index_bytes
        )
    )
    assert len(actual) == len(expected) + 2
    for row in actual:
        assert [leak["item_id"] for leak in row["leaks"]] == expected[row["text"]]
        assert row["contaminated"] == bool(row["leaks"])
    overlaps = {
        row["doc_id"]: [list(leak.values())[2:] for leak in row["leaks"]]
        for row in actual
    }
    assert overlaps[1] == overlaps[73] == [[1.0, 1.0]] and overlaps[71] == [[1.0, 0.0]]
    assert_other_columns_unchanged(actual, "leaks")


def test_handles_empty_inputs(spark):
    documents_df = documents(spark, assign_ids([BENCHMARK_ITEMS[0][1]]))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, create_df(spark, BENCHMARK_SCHEMA, []))
    ) == collect_sorted_tuples(documents_df)
    assert (
        collect_sorted_tuples(drop_contaminated(documents(spark, []), benchmark_df))
        == []
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_folder):
    items = [row["text"].casefold() for row in read_records(sample_folder, "benchmark")]
    rows = read_records(sample_folder, "documents")
    expected = [
        (row["doc_id"], any(item in row["text"].casefold() for item in items))
        for row in rows
    ]
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, sample_folder), "doc_id", "contaminated"
    ) == sorted(expected)


def test_flags_full_answer_or_long_span_regardless_of_overlap_ratio(spark):
    # Synthetic questions and answers.
    short_item = [f"s{n}" for n in range(32)]
    long_item = [f"l{n}" for n in range(300)]
    items = [
        (1, " ".join(short_item[:24]), " ".join(short_item[24:])),
        (2, " ".join(long_item[:225]), " ".join(long_item[225:])),
    ]
    cases = [(short_item[24:], [1]), (long_item[50:150], [2]), (long_item[50:62], [])]
    cases += [(long_item[start : start + 13], [2]) for start in range(288)]
    expected = {
        f"{generate_text(n, n % 70)} {' '.join(words)} {generate_text(n, 40)}": ids
        for n, (words, ids) in enumerate(cases)
    }
    actual = records(
        find_leaks(
            documents(spark, assign_ids(expected)),
            create_df(spark, BENCHMARK_SCHEMA, items),
            answer="answer",
        )
    )
    assert {
        row["text"]: [leak["item_id"] for leak in row["leaks"]] for row in actual
    } == expected
    assert all(0 < leak["score"] <= 1 for row in actual for leak in row["leaks"])


def test_benchmark_sharding_preserves_scores(spark):
    documents_df = documents(
        spark,
        assign_ids(
            replace_random_words(question, 2 + 2 * n, n)
            for n, question, _ in BENCHMARK_ITEMS
        ),
    )
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3]]
    )
    result_dfs = (
        find_leaks(documents_df, benchmark_df, answer="answer", max_index_bytes=size)
        for size in (1 << 20, 4000)
    )
    unsharded, sharded = (
        {row["doc_id"]: row["leaks"] for row in records(result_df)}
        for result_df in result_dfs
    )
    assert any(leak["score"] < 1 for leaks in unsharded.values() for leak in leaks)
    assert sharded == unsharded
