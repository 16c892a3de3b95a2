"""Tests for the corpus pipeline, running each stage on the previous stage's output. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stewardlake.llm.runtime import save
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_other_columns_unchanged,
    generate_text,
    replace_random_words,
)
from tests.support import create_df, records, collect_sorted_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(500, 40)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [BENCHMARK_TEXT, None]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_applies_and_preserves_clean_documents(spark, folder):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(2, 60_000),
        3: f"{generate_text(3, 50)} someone@example.org",
        None: generate_text(4, 80),
        10: None,
        11: "",
        12: "123 ?!",
        20: generate_text(1, 200).upper(),
        21: replace_random_words(generate_text(1, 200), 2, 0),
        30: f"{generate_text(5, 100)} {BENCHMARK_TEXT} {generate_text(6, 100)}",
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "aa", None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0]]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = save(stage(spark, docs_df, folder))
        stage_outputs.append(
            sorted(records(docs_df), key=lambda row: row["doc_id"] or 0)
        )
        assert_other_columns_unchanged(stage_outputs[-1], "token_ids")

    ids_by_stage = [[row["doc_id"] for row in output] for output in stage_outputs]
    assert ids_by_stage == [
        [None, 1, 1, 2, 3, 20, 21, 30],
        [None, 1, 2, 3, 30],
        *[[None, 1, 2, 3]] * 3,
    ]
    redacted_texts = texts | {3: f"{generate_text(3, 50)} <EMAIL>"}
    for row in stage_outputs[3]:
        assert (row["text"], row["lang"], row["n_chars"]) == (
            redacted_texts[row["doc_id"]],
            "aa",
            len(row["text"]),
        )
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in stage_outputs[4]
    )


def test_handles_empty_corpus(spark, folder):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert records(result_df) == [] and "token_ids" in result_df.columns


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": 1, "text": "word"}, {"doc_id": 2, "text": "12"}, {"doc_id": 3}],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.filter_by_language(spark, docs_df, folder), "doc_id"
    ) == [(1,)]
