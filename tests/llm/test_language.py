"""Tests that language identification follows the backoff rule and is accurate on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest

from stewardlake.llm import queries
from stewardlake.llm.language import (
    UNSEEN_FREQUENCY,
    DistinctWords,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
)
from tests.support import create_df, read_records, records, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages.
TRAINING_TEXTS = {
    "aa": generate_text(1, 400, "ta ri mo ke lu"),
    "bb": generate_text(2, 400, "schw ör ungs ke tz"),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*TRAINING_TEXTS.items(), (None, "zzz"), ("cc", None), ("dd", "12")],
        )
    )


def features(word: str, ngram_size: int) -> list[str]:
    padded = word if ngram_size <= 1 else f" {word} "
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) - ngram_size + 1)
        ]
        if ngram_size
        else [word]
    )


def compute_backoff_scores(word: str) -> list[float]:
    for ngram_size in (0, 5, 4, 3, 2, 1):
        language_counts = [
            Counter(
                ngram for token in text.split() for ngram in features(token, ngram_size)
            )
            for text in TRAINING_TEXTS.values()
        ]
        if known_ngrams := [
            ngram
            for ngram in features(word, ngram_size)
            if any(ngram in counts for counts in language_counts)
        ]:
            return [
                mean(
                    math.log1p(counts[ngram] / counts.total() / UNSEEN_FREQUENCY)
                    for ngram in known_ngrams
                )
                for counts in language_counts
            ]
    return [0.0, 0.0]


def test_word_scores_follow_the_backoff_rule(model):
    words = ["ke", "tari", "tarimokelutari", "xörungx", "xtzx", "qqoq", "qqq"]
    scores = model.score_words(DistinctWords(pa.array([" ".join(words).upper()])))
    assert model.languages == list(TRAINING_TEXTS)
    assert scores.tolist() == [
        pytest.approx(compute_backoff_scores(word), rel=1e-5) for word in words
    ]


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = f"{generate_text(3, 20_000, 'ta ri mo')} {generate_text(4, 50_000, 'schw ör ungs')}"
    expected = dict.fromkeys([None, "", "12 !? ́ 😀"], ("und", 0.0)) | {
        "日本語": ("aa", 0.0),
        mixed_language_text: ("bb", 1.0),
    }
    rows = [*assign_ids(expected), (None, ""), (2, "")]
    actual = records(identify_language(documents(spark, rows, clashing=True), model))
    assert len(actual) == len(rows)
    assert all(
        (row["lang_pred"], row["score"]) == expected[row["text"]] for row in actual
    )
    assert_other_columns_unchanged(actual, "score")
    assert records(identify_language(documents(spark, []), model)) == []


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [("yy", "same words"), ("xx", "same words")])
    )
    assert [column.tolist() for column in tied_model.predict(pa.array(["same"]))] == [
        ["xx"],
        [0.5],
    ]


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_tuples(
        identify_language(documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_folder, "documents")
    }
    predictions = records(queries.document_languages(spark, sample_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]]
            for row in predictions
            if row["held_out"]
        )
        >= 0.97
    )
