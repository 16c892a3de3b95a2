"""Tests for column expressions and row-level helpers against hand-computed expected values."""

import uuid
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stewardlake.functions import cleaning, text, urls
from stewardlake.functions.batching import call_in_batches
from stewardlake.functions.identifiers import uuid5
from stewardlake.functions.markup import read_page
from stewardlake.functions.splitting import Splitter
from stewardlake.functions.vectors import is_valid_embedding, filter_valid_vectors
from tests.brute_force import split_into_chunks
from tests.support import create_df, records


@pytest.fixture
def maps(spark):
    """Assert that a column function maps each key of `cases` to its value."""

    def assert_maps(column_fn, cases, input_type="string"):
        df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
        results = [
            row["result"]
            for row in records(df.select(column_fn(col("value")).alias("result")))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_maps


def test_normalize_flag_is_true_only_for_1_uppercase_y_and_yes(maps):
    false_cases = dict.fromkeys(["y", "true", "0", "1.0", " 1", "", None], False)
    maps(
        cleaning.normalize_flag,
        {"1": True, "Y": True, "yes": True, "YES": True, **false_cases},
    )


def test_unmapped_inquiries_use_default_period(maps):
    periods = {
        29: (2026, 2),
        30: (2024, 1),
        35: (2025, 3),
        36: (2026, 1),
        37: (2026, 2),
    }
    expected = {
        inquiry: dict(zip(["year", "period_seq_number"], period))
        for inquiry, period in periods.items()
    }
    maps(cleaning.inquiry_period, expected, "int")
    maps(
        lambda inquiry: cleaning.inquiry_period(inquiry, {1: (2030, 1)}, (0, 0))[
            "year"
        ],
        {1: 2030, 30: 0},
        "bigint",
    )


def test_clamp_keeps_nulls(maps):
    maps(
        lambda amount: cleaning.clamp_minimum(amount, 1500),
        {1499: 1500, 1500: 1500, 1501: 1501, None: None},
        "int",
    )


def test_coerce_integer(maps):
    maps(
        cleaning.coerce_integer,
        {
            "3": 3,
            "3.0": 3,
            str(2**63 - 1): 2**63 - 1,
            "None": None,
            "NaN": None,
            None: None,
        },
    )


@pytest.mark.parametrize("value", ["3.5", str(2**63), "1e40"])
def test_coerce_integer_raises_on_truncation_or_overflow(maps, value):
    with pytest.raises(Exception, match="Not a 64-bit whole number"):
        maps(cleaning.coerce_integer, {value: None})


def test_drug_class_and_pseudonym(maps):
    maps(
        cleaning.drug_class,
        {"J01CA04": "J01", "J0": "J0", "💊💊💊💊": "💊💊💊", None: None},
    )
    maps(cleaning.pseudonymize, {"General Hospital": "7e74c01d", None: None})


def test_survey_dates_are_parsed_strictly_without_timezone_shift(maps):
    invalid = [
        "0000-00-00",
        "2025-02-30",
        "03/02/2025",
        " 2025-02-03",
        "2025-02-03 10:00",
        "2025-02-03 23:59:60",
    ]
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
    }
    maps(cleaning.parse_survey_date, valid | dict.fromkeys(invalid))


def test_invalid_bytes_are_replaced(maps):
    # The corrupted bytes are synthetic test data.
    cases = [
        b"a\xffb",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x92",
        b"\xc0\xaf",
        b"\xef\xbb\xbfkept",
    ]
    maps(
        text.decode_utf8,
        {case: case.decode("utf-8", "replace") for case in cases},
        "binary",
    )


def test_all_unicode_white_space_is_stripped(maps):
    maps(
        text.strip_white_space,
        {
            f"{text.WHITE_SPACE}a \n b{text.WHITE_SPACE}": "a \n b",
            "\n": "",
            "\x1fa": "\x1fa",
        },
    )


def test_file_suffix(maps):
    no_suffix_cases = dict.fromkeys([None, "", "notes", "notes.", ".txt"], "")
    maps(
        text.file_suffix,
        {
            "a.TXT": ".txt",
            "v1.2.md": ".md",
            "..md": ".md",
            "a.txt\n": ".txt\n",
            **no_suffix_cases,
        },
    )


def test_first_select_statement(maps):
    # The model replies are synthetic test data.
    cases = {
        "```sql\nSELECT 1\nFROM t;\n```\n```SELECT 2;```": "SELECT 1\nFROM t;",
        "select 1": None,
        "no; SQL": None,
    }
    maps(text.first_select_statement, cases)


def test_uuid5_matches_standard_library(maps):
    names = ["doc1::chunk::0", "", "é💊", *(f"d::chunk::{n}" for n in range(60))]
    maps(uuid5, {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names})


def test_page_language(maps):
    paths = {"/fr/a": "fr", "/ja": "ja", "//es/a b?x=/ru/": "es"}
    paths |= dict.fromkeys(["/de/a", "/french", "/", "?/fr"], "en")
    maps(
        urls.page_language,
        {f"https://site.example{path}": language for path, language in paths.items()},
    )


@pytest.mark.parametrize(
    ("href", "target"),
    [
        ("g", "http://a/b/c/g"),
        ("./g/", "http://a/b/c/g/"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("g/../h", "http://a/b/c/h"),
        ("..g", "http://a/b/c/..g"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("g//h?#", "http://a/b/c/g//h?#"),
        ("HTTP://A/./x", "HTTP://A/x"),
        ("mailto:x@y", "mailto:x@y"),
    ],
)
def test_resolve_link_follows_rfc_3986(href, target):
    assert urls.resolve_link("http://a/b/c/d;p?q", href) == target


def test_page_text_excludes_scripts_navigation_and_comments():
    markup = (
        b"<title> A &amp; B </title><script>'<a href=\"/no\"></p>'</script><nav><a href=/menu>menu</a></nav>"
        b"<p>1 < 2<!-- <a href='/draft'> -->then&nbsp;<li><a href='/menu'>x</a><a href='https://other.example'></a>"
    )
    assert read_page(markup, "https://s.example", "https://s.example") == {
        "title": " A & B ",
        "text": "A & B\n1 < 2\nthen\nx",
        "links": [("https://s.example/menu", 2)],
    }


# Synthetic fragments of malformed HTML.
MALFORMED_HTML_FRAGMENTS = [
    b"<",
    b"<!",
    b"<![",
    b"]>",
    b"</nav>",
    b"<nav",
    b">",
    b"&#",
    b"9" * 5000,
    b"a",
    b"\xff",
]


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
@settings(database=None, deadline=None)
def test_read_page_does_not_raise_on_malformed_html(fragments):
    read_page(b"".join(fragments), "https://s.example", "https://s.example")


@pytest.mark.parametrize(
    "scrap",
    [b"<![foo]>", b"<![ x>", b"<![if x>", b"<![CDATA[ a > b ]]>", b"&#" + b"9" * 5000],
)
def test_read_page_continues_after_unrecognized_markup(scrap):
    page = read_page(
        b"<p>one</p>" + scrap + b"<p>two</p><a href='/x'>",
        "https://s.example",
        "https://s.example",
    )
    assert page["text"].replace("\N{REPLACEMENT CHARACTER}\n", "") == "one\ntwo"
    assert page["links"] == [("https://s.example/x", 1)]


def test_text_without_separators_is_split_by_character():
    letters = "".join(chr(0x4E00 + n) for n in range(1000))
    assert Splitter().split(letters) == [letters[:512], letters[462:974], letters[924:]]
    assert Splitter().split(" \n\n ") == []


@given(
    pieces=st.lists(
        st.sampled_from(
            ["a", "bcd", "e" * 13, " ", ".", ". ", "\n", "\n\n", "\xa0", "💊"]
        ),
        max_size=80,
    ),
    size=st.integers(4, 30),
    overlap=st.integers(0, 3),
)
@settings(database=None, deadline=None, max_examples=500)
def test_splitter_matches_reference_implementation(pieces, size, overlap):
    chunks = Splitter(size, overlap).split("".join(pieces))
    assert chunks == split_into_chunks("".join(pieces), size, overlap)
    assert all(0 < len(chunk) <= size for chunk in chunks)


def test_spark_and_arrow_embedding_filters_agree(spark):
    nan, inf = float("nan"), float("inf")
    embeddings = [
        [1.0, 0.0],
        [0.0, -1e-40],
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, None],
    ]
    df = create_df(spark, "n int, embedding array<float>", enumerate(embeddings))
    assert [
        row.n for row in df.filter(is_valid_embedding(col("embedding"), 2)).collect()
    ] == [0, 1]
    assert list(
        filter_valid_vectors(pa.array(embeddings, pa.list_(pa.float32())), 2)[0]
    ) == [0, 1]


def test_call_in_batches_isolates_item_failures():
    outcomes = list(
        call_in_batches(
            lambda batch: [6 // n for n in batch], [1, 0, 2, 3], 3, (ZeroDivisionError,)
        )
    )
    assert [outcome.result for outcome in outcomes] == [6, None, 3, 2]
    assert [bool(outcome.error) for outcome in outcomes] == [False, True, False, False]


def test_call_in_batches_fails_fast_on_unexpected_error():
    calls = []
    with pytest.raises(ZeroDivisionError):
        list(
            call_in_batches(
                lambda batch: calls.append(batch) or 1 / 0,
                [1, 2, 3],
                3,
                refusals=(ValueError,),
            )
        )
    assert calls == [[1, 2, 3]]
