"""Tests that extendible hashing splits exactly the buckets that exceed the size limit."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, octet_length

from stewardlake.llm import queries, sharding
from stewardlake.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    key_hash,
    look_up_shards,
    write_shards,
)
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


def split_recursively(
    sizes_by_hash: dict[str, int], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    """Map each hash, given as a bit string, to its bucket."""
    bucket = {
        bits: size for bits, size in sizes_by_hash.items() if bits.startswith(prefix)
    }
    if len(bucket) <= 1 or sum(bucket.values()) <= max_bytes:
        return dict.fromkeys(bucket, f"s{prefix}")
    return split_recursively(bucket, max_bytes, prefix + "0") | split_recursively(
        bucket, max_bytes, prefix + "1"
    )


def test_shards_match_recursive_splitting(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_LOOK_AHEAD", 1)
    docs_df = documents(
        spark,
        assign_ids(
            generate_text(seed, 150 if seed % 20 == 0 else 1 + seed % 20)
            for seed in range(300)
        ),
    )
    sharded_df = assign_shards(docs_df, build_directory(docs_df, 1000), 1000)
    bits = lpad(F.bin(key_hash(col("doc_id"))), HASH_BITS, "0").alias("bits")
    actual = collect_sorted_tuples(
        sharded_df.select(bits, octet_length("text").alias("size"), "shard")
    )
    assert len(actual) == 300
    assert {bits: shard for bits, _, shard in actual} == split_recursively(
        {bits: size for bits, size, _ in actual}, 1000
    )
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("EvalPython", "MapInArrow", "NestedLoop")
    )


def test_writes_all_edge_case_rows_within_shard_size_limit(
    spark, as_if_large, tmp_path
):
    rows = [
        *assign_ids([*EDGE_CASE_TEXTS, "é" * 1000]),
        *[(50, "same row " * 50)] * 14,
        *[(None, "no key " * 100)] * 5,
    ]
    written_rows = records(
        write_shards(documents(spark, rows, clashing=True), str(tmp_path), 2000)
    )
    assert sorted(
        ((row["doc_id"], row["text"]) for row in written_rows), key=repr
    ) == sorted(rows, key=repr)
    assert_other_columns_unchanged(written_rows, "shard")
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row["shard"]].append(len((row["text"] or "").encode()))
    assert all(
        sum(sizes) <= 2000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )

    shard_prefixes = dict(
        collect_sorted_tuples(
            look_up_shards(spark, str(tmp_path), documents(spark, rows)),
            "doc_id",
            "shard",
        )
    )
    assert all(
        row["shard"].split("-")[0] == shard_prefixes[row["doc_id"]]
        for row in written_rows
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert records(write_shards(documents(spark, []), str(tmp_path))) == []


def test_sharding_preserves_sample_document_ids_and_sizes(spark, sample_folder):
    expected = sorted(
        (row["doc_id"], len(row["text"].encode()))
        for row in read_records(sample_folder, "documents")
    )
    assert (
        collect_sorted_tuples(
            queries.document_shards(spark, sample_folder), "doc_id", "n_bytes"
        )
        == expected
    )
