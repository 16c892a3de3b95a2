"""Tests for pattern-based and context-based PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random

from stewardlake.llm import queries
from stewardlake.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
)
from tests.support import (
    get_executed_plan,
    read_records,
    records,
    collect_sorted_tuples,
)

PATTERN_ONLY_BOOTSTRAP = BootstrapConfig(iterations=0, cue_words=())
PII_EDGE_CASES = (
    "😀 a@b.c_d@e.f é x@y a.b@c-d.e.f. @a.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.256 001.0002.3.00000000000000000000000255 1.2.3 9999999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 1, 000000000000, 00000000000, 4111  1111 1111 1111",
    "+1 (555) 010-9999. +12345678 ++123456789- +1234567890123456 +0000 0000 0000 +10.20.30.400",
    "4111111111111111@1.2.3.4 ٤١١١١١١١١١١١١١١١",
    "1" * 4000 + " " + "1 " * 30_000 + "a" * 8000 + "@" + "b." * 20_000,
    " é ".join(f"u{n}@example.org 10.0.{n % 300}.1" for n in range(1500)),
)


def get_spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["spans"]]


def test_pattern_detection_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "0",
        "0000",
        "1",
        "25",
        "256",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        ")",
        "@",
        "a",
        "é",
        "\n",
        "_",
        "1.2",
    ]
    random_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(200)]
    rows = [
        *assign_ids([*PII_EDGE_CASES, *EDGE_CASE_TEXTS, *random_texts]),
        (None, PII_EDGE_CASES[0]),
        (1, PII_EDGE_CASES[0]),
        (1, PII_EDGE_CASES[1]),
    ]
    pii_df = find_personal_data(
        documents(spark, rows, clashing=True), PATTERN_ONLY_BOOTSTRAP
    )
    actual = records(pii_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert get_spans(row) == brute_force.find_pii_spans(row["text"])
    assert_other_columns_unchanged(actual, "spans")
    assert not any(
        operator in get_executed_plan(pii_df.limit(1))
        for operator in ("EvalPython", "MapInArrow", "Pandas")
    )


def test_bootstrapping_from_seeds_detects_unseen_identifiers(spark, as_if_skewed):
    texts = [f"please reach user{n}@example.org today" for n in range(30)]
    texts += [f"please reach ZX-9000{n} today" for n in range(8)]
    texts += [f"filed under ZX-9000{n}" for n in range(8)] + ["filed under QQ/77/123"]
    non_pii_texts = [f"we sold {n}00000 units" for n in range(1, 9)] + [
        "please reach 2024-01-31 today",
        generate_text(1, 50),
    ]
    rows = assign_ids([*texts, *non_pii_texts, "the password: hunter12345"])
    actual = records(
        find_personal_data(documents(spark, rows), BootstrapConfig(min_score=0.6))
    )
    matches_by_text = {
        row["text"]: [row["text"][start:end] for _, start, end in get_spans(row)]
        for row in actual
    }
    assert (
        matches_by_text["please reach ZX-90003 today"]
        == matches_by_text["filed under ZX-90003"]
        == ["ZX-90003"]
    )
    assert matches_by_text["filed under QQ/77/123"] == ["QQ/77/123"]
    assert matches_by_text["the password: hunter12345"] == ["hunter12345"]
    assert not any(matches_by_text[text] for text in non_pii_texts)


def test_learned_shapes_detect_adjacent_numbers_missed_by_patterns(spark):
    seeds = [f"+1 (555) 010-000{n}" for n in range(12)] + [
        f"token = ab{n:04}cd{n:04}" for n in range(12)
    ]
    seeds += [
        card
        for n in range(120)
        if brute_force.find_pii_spans(card := f"4000000000000{n:03}")
    ]
    expected = {
        "+1 (555) 010-7777 192.168.100.200": ["+1 (555) 010-7777", "192.168.100.200"],
        "😀 +1 (555) 010-8888 4111111111111111": [
            "+1 (555) 010-8888",
            "4111111111111111",
        ],
        "4111111111111112 5555555555554444": ["5555555555554444"],
        "u@1.2.3.4.org zz9999yy8888": ["u@1.2.3.4.org", "1.2.3.4", "zz9999yy8888"],
        "4111111111111113, 300.300.300.300, +12.34567 and zz9999yy88": [],
    }
    actual = records(
        find_personal_data(documents(spark, assign_ids([*seeds, *expected])))
    )
    matches_by_text = {
        row["text"]: [row["text"][start:end] for _, start, end in get_spans(row)]
        for row in actual
    }
    assert {text: matches_by_text[text] for text in expected} == expected


def test_empty_input_returns_no_rows(spark):
    assert records(redact_personal_data(documents(spark, []))) == []


def test_redaction_replaces_only_pii_spans(spark):
    expected = {
        "😀 a@b.cd, 1.2.3.4 é": "😀 <EMAIL>, <IP> é",
        "4111111111111111@1.2.3.4!": "<EMAIL>!",
        "+0000 0000 0000": "<PHONE>",
        "token = AB123456": "token = <IDENTIFIER>",
        " é ".join(f"u{n}@example.org" for n in range(400)): " é ".join(
            ["<EMAIL>"] * 400
        ),
        "version 1.2": "version 1.2",
        "": "",
        None: None,
    }
    docs_df = documents(spark, assign_ids(expected), clashing=True)
    redacted_df = redact_personal_data(docs_df, BootstrapConfig(iterations=0))
    actual = sorted(records(redacted_df), key=lambda row: row["doc_id"])
    assert [row["text"] for row in actual] == list(expected.values())
    assert redacted_df.columns == docs_df.columns
    assert_other_columns_unchanged(actual)


def test_sample_documents_match_brute_force(spark, sample_folder):
    expected = []
    for row in read_records(sample_folder, "documents"):
        spans = brute_force.find_pii_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        expected.append((row["doc_id"], *counts, digest))
    assert collect_sorted_tuples(
        queries.personal_data_spans(spark, sample_folder).drop("spans")
    ) == sorted(expected)


def test_redacts_long_secrets_and_number_lists(spark):
    # The keys, JWT and numbers are synthetic.
    numbers = [f"123-45-{6700 + n}" for n in range(12)]
    secrets = [
        "ab12" * 100,
        ("k" * 40 + "7") * 5,
        f"eyJ{'a' * 30}.eyJ{'b' * 90}1.{'c' * 20}-_{'d' * 20}",
        *numbers,
    ]
    expected = {f"token = {secret}": "token = <IDENTIFIER>" for secret in secrets}
    expected |= {
        "😀 " + " ".join(numbers[:n]): "😀" + " <IDENTIFIER>" * n for n in (3, 12)
    }
    expected |= {
        f"{numbers[0]} 987-65-4321 {numbers[1]}": "<IDENTIFIER> 987-65-4321 <IDENTIFIER>"
    }
    expected |= {"ssn " + " ".join(numbers[1:]): "ssn <IDENTIFIER>"}
    for row in records(find_personal_data(documents(spark, assign_ids(expected)))):
        text = row["text"]
        for kind, start, end in reversed(get_spans(row)):
            text = f"{text[:start]}<{kind.upper()}>{text[end:]}"
        assert (text, len(row["spans"])) == (expected[row["text"]], text.count("<"))


def test_bootstrapping_propagates_through_chained_contexts(spark):
    # The identifiers are synthetic. Each context has all identifiers from the previous context, plus a new one.
    contexts = ["token", "alpha", "beta", "gamma", "delta"]
    texts = [
        f"{word} {700000 + n}"
        for step, word in enumerate(contexts)
        for n in range(10 + step)
    ]
    actual = records(find_personal_data(documents(spark, assign_ids(texts))))
    assert [len(row["spans"]) for row in actual] == [1] * len(texts)
