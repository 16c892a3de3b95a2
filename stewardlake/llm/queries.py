"""Predefined corpus queries over a folder containing the `documents`, `pages` and `benchmark` Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    nvl,
    octet_length,
    sha2,
    size,
    transform,
)

from stewardlake.llm.byte_pairs import BytePairCodec, encode_texts
from stewardlake.llm.decontamination import find_leaks
from stewardlake.llm.fingerprints import edit_distance_components
from stewardlake.llm.jaccard import jaccard_components
from stewardlake.llm.language import identify_language, train_language_model
from stewardlake.llm.personal_data import PII_TYPES, LEARNED_KIND, find_personal_data
from stewardlake.llm.repeats import remove_duplicate_substrings
from stewardlake.llm.runtime import sanitize_text
from stewardlake.llm.sharding import write_shards
from stewardlake.llm.token_files import (
    TokenizerFile,
    read_token_files,
    write_token_files,
)
from stewardlake.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from stewardlake.session import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def vocabulary_path(name: str, tokenizer_folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_folder`, falling back to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether `URL_RULES` allows or blocks each page, along with the matching rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate cluster (Jaccard similarity >= 0.75)."""
    return jaccard_components(_table(spark, folder, "documents"))


def token_file_contents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    encoder = TokenizerFile(
        vocabulary_path(WORD_VOCABULARY, tokenizer_folder), drops_white_space=True
    )
    output_folder = scratch_folder(spark, "tokens")
    write_token_files(
        _table(spark, folder, "documents"),
        output_folder,
        encoder,
        end_id=END_OF_DOCUMENT,
    )
    tokenized = read_token_files(spark, output_folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests that identify its token ids and verify a lossless round trip."""
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY, tokenizer_folder))
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(documents, codec, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as size-limited shards and read back each document's shard and size in bytes."""
    sharded = write_shards(
        _table(spark, folder, "documents"), scratch_folder(spark, "shards")
    )
    return sharded.select(
        "doc_id",
        "shard",
        nvl(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(
        _table(spark, folder, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(sanitize_text("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum match metrics (0 if clean)."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    annotated = find_leaks(documents, _table(spark, folder, "benchmark"))
    metrics = ("score", "question_overlap", "answer_overlap")
    return annotated.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all its spans serialized as text."""
    annotated = find_personal_data(
        _table(spark, folder, "documents").select("doc_id", "text")
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    rule_based_spans = F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
    return annotated.select(
        "doc_id",
        *(count_spans(pii_type.name) for pii_type in PII_TYPES),
        sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def edit_distance_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate cluster, based on edit distance relative to length."""
    return edit_distance_components(_table(spark, folder, "documents"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
