"""Test that the vectorized BPE encoder matches tiktoken and that decoding is lossless."""

from __future__ import annotations

import base64
import hashlib
import random
import unicodedata
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardlake.llm import chunks, queries
from stewardlake.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    assign_ids,
    generate_text,
)
from tests.support import create_df, read_records, records, collect_sorted_tuples


@cache
def both(
    name: str = queries.BYTE_VOCABULARY, pattern: str = SPLIT_PATTERN
) -> tuple[BytePairCodec, tiktoken.Encoding]:
    path = queries.vocabulary_path(name)
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoder = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.from_file(path, pattern), reference_encoder


def assert_same_ids(texts: list[str], *codec_args: str) -> None:
    codec, reference_encoder = both(*codec_args)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, row in zip(texts, ids.rows())
        if row.tolist() != reference_encoder.encode_ordinary(text)
    ] == []
    assert codec.decode(ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \n\t\r\x0b\x1c\x85\xa0  　'stlvea1é日😀.!"), max_size=20))
def test_whitespace_and_contractions_match_tiktoken(texts):
    assert_same_ids(texts)


def test_unicode_characters_match_tiktoken():
    chars = map(chr, [*range(0x3100), *range(0x3100, 0x110000, 23)])
    assert_same_ids(
        [f"a{char}'s  {char} 1" for char in chars if unicodedata.category(char) != "Cs"]
    )


def test_varying_pretoken_lengths_match_tiktoken():
    rng = random.Random(0)
    lengths = [*range(1, 70), 255, 256, 257, 511, 512, 513, 20_000]
    assert_same_ids(
        [
            "".join(rng.choices(alphabet, k=n))
            for n in lengths
            for alphabet in ("a", " ", "=", "the")
        ]
    )


def test_custom_vocabulary_and_pattern_match_tiktoken():
    assert_same_ids(
        [text or "" for text in EDGE_CASE_TEXTS],
        "byte_bpe_multi_50k.tiktoken",
        r"\S+\s*|\s+",
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 3000)
    for seed in range(6):
        assert_same_ids([generate_text(seed, 60)])


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip(spark):
    codec, reference_encoder = both()
    rows = [
        *assign_ids([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "x"),
        (4, "x"),
    ]
    actual = records(
        decode_ids(encode_texts(documents(spark, rows, clashing=True), codec), codec)
    )
    assert len(actual) == len(rows)
    for row in actual:
        ids = reference_encoder.encode_ordinary(text := row["text"] or "")
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            text.encode(),
        )
    assert_other_columns_unchanged(actual, "token_ids")
    assert records(decode_ids(encode_texts(documents(spark, []), codec), codec)) == []


def test_unknown_ids_decode_to_replacement_character(spark):
    df = create_df(
        spark, "token_ids array<bigint>", [(None,), ([64, None, -3, 60_000],)]
    )
    assert collect_sorted_tuples(decode_ids(df, both()[0]), "decoded") == [
        (b"",),
        (("a" + "�" * 3).encode(),),
    ]


def test_sample_documents_match_tiktoken(spark, sample_folder):
    expected = []
    for row in read_records(sample_folder, "documents"):
        ids = np.array(both()[1].encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.byte_pair_digests(spark, sample_folder)
    ) == sorted(expected)
