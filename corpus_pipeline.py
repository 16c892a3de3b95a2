"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage; `sf_dir` is the directory
containing the `documents` and `benchmark` tables. Every stage handles empty input, nulls in any column, duplicate rows
and extra columns of any name. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when, xxhash64

from stewardlake.llm.byte_pairs import BytePairCodec, encode_texts
from stewardlake.llm.decontamination import drop_contaminated
from stewardlake.llm.jaccard import drop_near_duplicates
from stewardlake.llm.language import identify_language, train_language_model
from stewardlake.llm.personal_data import redact_personal_data
from stewardlake.llm.queries import BYTE_VOCABULARY, vocabulary_path
from stewardlake.llm.runtime import save, sanitize_text, unique_column_name

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below `MIN_LANGUAGE_SCORE`.

    The model is trained on rows with a `lang` label, and missing labels are filled with the prediction. If no rows
    are labelled, no model can be trained, so only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("row")), model, text="row.text"
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard threshold 0.75 on 5-word shingles).

    Documents with no words never match and are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving all other rows unchanged."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` where the text changed. No rows are dropped."""
    original_hash_col = unique_column_name(docs, "original")
    redacted = redact_personal_data(
        docs.withColumn(original_hash_col, xxhash64("text"))
    )
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` round-trip flag. Null text yields no tokens."""
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY))
    decoded = encode_texts(docs, codec, round_trip=True)
    return decoded.withColumn(
        "lossless", col("decoded") == sanitize_text("text").cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
