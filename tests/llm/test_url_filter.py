"""Tests that trie-based URL filtering returns the same verdict as a linear scan of the rules."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stewardlake.llm import queries
from stewardlake.llm.sql import URL_VERDICTS
from stewardlake.llm.url_filter import ALLOW, BLOCK, UrlRule, RuleTrie, apply_url_rules
from tests.llm.corpus import assert_other_columns_unchanged, documents, assign_ids
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    run_duckdb_query,
    collect_sorted_tuples,
)

HOSTS = st.text("ab.", min_size=1, max_size=5)
PATHS = st.just("") | st.text("ab/", max_size=5).map("/".__add__)


@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=30
    ),
    HOSTS,
    PATHS,
)
def test_trie_matches_linear_scan(rules, host, path):
    for probe_host, probe_path in [
        (host, path),
        *((f"{host}.{rule.host}", rule.path + path) for rule in rules),
    ]:
        matching_rules = [
            (len(rule.host + rule.path), rule.verdict == BLOCK, rule.host + rule.path)
            for rule in rules
            if f".{probe_host}".endswith(f".{rule.host}")
            and probe_path.startswith(rule.path)
        ]
        assert RuleTrie(rules).longest_match(probe_host, probe_path) == max(
            matching_rules, default=None
        )


@pytest.mark.parametrize("max_trie_bytes", [1 << 20, 200])
def test_handles_edge_case_urls(spark, max_trie_bytes):
    expected = {
        "https://A.Example.NET/en/X?q=://b/#c": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/\n": ("badexample.net", "/en/\n", "net/", BLOCK),
        "https://example.net?/en/": ("example.net", "", None, ALLOW),
        "https://example.com/de": ("example.com", "/de", None, ALLOW),
        "https://Éxample.com:80/de/": ("Éxample.com:80", "/de/", None, ALLOW),
        "://org" + "/fr" * 50_000: ("org", "/fr" * 50_000, "org/fr/", ALLOW),
    } | dict.fromkeys([None, "", "example.net/x"], ("", "", None, ALLOW))
    rules_df = create_df(
        spark,
        "verdict string, host string, path string",
        [*queries.URL_RULES * 2, (None, "org", None)],
    )
    pages_df = documents(
        spark, [*assign_ids(expected), (None, ""), (None, "")], clashing=True
    )
    actual = records(
        apply_url_rules(pages_df, rules_df, url="text", max_trie_bytes=max_trie_bytes)
    )
    assert len(actual) == len(expected) + 2
    assert all(
        (row["host"], row["path"], row["rule"], row["verdict"]) == expected[row["text"]]
        for row in actual
    )
    assert_other_columns_unchanged(actual)


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        records(apply_url_rules(documents(spark, []), queries.URL_RULES, url="text"))
        == []
    )
    verdicts_df = apply_url_rules(
        documents(spark, [(1, "http://a.net/")]), [], url="text", default=BLOCK
    )
    assert collect_sorted_tuples(verdicts_df, "rule", "verdict") == [(None, BLOCK)]


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="A rule needs"):
        RuleTrie([UrlRule("deny", "example.org")])


def test_sample_pages_match_duckdb(spark, sample_folder):
    assert_same_rows(
        queries.url_verdicts(spark, sample_folder),
        run_duckdb_query(sample_folder, URL_VERDICTS),
    )
