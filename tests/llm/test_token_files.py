"""Tests that token IDs round-trip through Simple-8b files unchanged and in order."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stewardlake.llm import queries
from stewardlake.llm.simple8b import pack, unpack
from stewardlake.llm.token_files import (
    TokenFile,
    TokenizerFile,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_text
from tests.support import read_records, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.vocabulary_path(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def encoder() -> TokenizerFile:
    return TokenizerFile(
        queries.vocabulary_path(queries.WORD_VOCABULARY), drops_white_space=True
    )


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=5),
    st.floats(0, 1),
    st.floats(0, 1),
)
def test_pack_unpack_round_trips_any_range(segments, fraction_a, fraction_b):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bit_width, count) for bit_width, count in segments)]
    ).astype(np.uint32)
    start, end = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    packed = pack(ids)
    assert unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert unpack(packed, start, end).tolist() == ids[start:end].tolist()


def test_selectors_adapt_to_id_distribution():
    constant = pack(np.full(960, 49_000, np.uint32))
    distinct = pack(np.arange(960, dtype=np.uint32))
    assert (len(constant.words), len(constant.escapes)) == (960 // 60, 0)
    assert (len(distinct.words), len(distinct.escapes)) == (960 // 240, 960)


@settings(deadline=None)
@given(texts=st.lists(st.text(" \n\t\x0b\x1c\x85\xa0 ́'sTΣİe1é日😀.<|"), max_size=10))
def test_per_word_encoding_matches_reference_tokenizer(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        row.tolist() for row in encoder(pa.array(texts, pa.string())).rows()
    ] == expected


def test_whitespace_sensitive_tokenizer_rejects_per_word_encoding():
    path = queries.vocabulary_path("byte_bpe_50k.json")
    assert (
        TokenizerFile(path)(pa.array(["a  b"])).values.tolist()
        == Tokenizer.from_file(path).encode("a  b").ids
    )
    with pytest.raises(ValueError, match="depend on white space"):
        TokenizerFile(path, drops_white_space=True)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, as_if_large, library, encoder, tmp_path
):
    rows = [
        (None, "no id"),
        *assign_ids(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 50_000),
                *(generate_text(n, 90) for n in range(60)),
            ],
            -4,
        ),
    ]
    rows += [(2**62, "twice")] * 2
    folder = tmp_path / "100% tokens"
    write_token_files(
        documents(spark, rows[::-1], clashing=True),
        str(folder),
        encoder,
        end_id=2,
        ids_per_file=1000,
    )
    files = sorted((folder / "data").iterdir())
    (folder / "data" / "000000-00000-of-a-lost-attempt.s8b").write_bytes(
        files[0].read_bytes()[:100]
    )

    encoded_docs = [encode_with_eos(library, text) for _, text in rows]
    offsets = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(encoded) // 4, encoded)
        for (doc_id, _), offset, encoded in zip(rows, offsets, encoded_docs)
    ]
    assert collect_sorted_tuples(read_token_files(spark, str(folder))) == expected
    assert len(files) > 8
    with pytest.raises(ValueError):
        TokenFile.from_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(folder), encoder, end_id=2)


def test_empty_input_round_trips(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=2)
    assert records(read_token_files(spark, str(tmp_path))) == []


def test_sample_documents_match_reference_tokenizer(spark, sample_folder, library):
    expected, offset = [], 0
    for row in sorted(
        read_records(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        encoded = encode_with_eos(library, row["text"])
        expected.append((row["doc_id"], offset, len(encoded) // 4, zlib.crc32(encoded)))
        offset += len(encoded) // 4
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, sample_folder))
        == expected
    )
