"""Tests for crawling stored page fetches and ingesting them into the knowledge base."""

from datetime import datetime

import pytest

from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.site.crawl import crawl_and_ingest
from stewardlake.site.queries import (
    crawl_and_ingest_site,
    page_text,
    refresh_site_documents,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    collect_sorted_tuples,
    write_tables,
)

SITE = "https://site.example"


def make_fetch(fetch_id, path, html):
    page = {
        "base_url": SITE,
        "url": SITE + path,
        "content_type": "text/html",
        "body": html.encode(),
    }
    return page | {"fetch_id": fetch_id, "fetched_at": datetime(2026, 4, fetch_id)}


@pytest.mark.parametrize("folder", ["awkward_folder", "sample_folder"])
def test_crawl_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    crawled_pages = records(crawl_and_ingest_site(spark, folder))
    doc_ids = [row.pop("doc_id") for row in crawled_pages]
    assert_same_rows(crawled_pages, brute_force.crawl_and_ingest_site(folder))
    assert [doc_id is None for doc_id in doc_ids] == [
        row["status"] == "rejected" for row in crawled_pages
    ]
    assert len(set(doc_ids) - {None}) == len(doc_ids) - doc_ids.count(None) > 0


def test_page_text_drops_pages_under_200_characters(spark, tmp_path):
    fetches = [
        make_fetch(1, "/a", "<p>" + "💊" * 199),
        make_fetch(2, "/b", "<p>" + "💊" * 200),
    ]
    folder = write_tables(tmp_path, site_pages=fetches)
    assert collect_sorted_tuples(
        page_text(spark, folder), "fetch_id", "char_count"
    ) == [(2, 200)]


def test_recrawl_versions_refetched_pages_without_duplicates(spark, tmp_path):
    kb = KnowledgeBase(spark, str(tmp_path))
    fetches = [
        make_fetch(1, "", f"<a href='/fr/a'>{'x' * 200}</a><a href='/dead'></a>"),
        make_fetch(2, "/fr/a", "y" * 1000),
    ]
    assert (
        crawl_and_ingest(create_df(spark, "site_pages", fetches), kb).visited_urls == 3
    )
    crawl_and_ingest(
        create_df(spark, "site_pages", [*fetches, make_fetch(3, "/fr/a", "z" * 200)]),
        kb,
    )
    assert collect_sorted_tuples(kb.catalog(), "filename", "language", "version") == [
        ("fr_a.txt", "fr", 2),
        ("index.txt", "en", 1),
    ]
    assert collect_sorted_tuples(kb.vectors(), "text") == [("x" * 200,), ("z" * 200,)]


def test_refresh_writes_only_changed_pages(spark, tmp_path):
    def make_homepage_fetch(fetch_id, *paths):
        return make_fetch(
            fetch_id,
            "",
            "x" * 200 + "".join(f"<a href='{path}'></a>" for path in paths),
        )

    kb = KnowledgeBase(spark, str(tmp_path))
    other_site_fetch = make_fetch(9, "", "o" * 200) | dict.fromkeys(
        ("base_url", "url"), "https://other.example"
    )
    initial_fetches = [
        make_homepage_fetch(1, "/a", "/b"),
        make_fetch(2, "/a", "a" * 1000),
        make_fetch(3, "/b", "b" * 200),
    ]
    new_fetches = [
        make_homepage_fetch(4, "/a", "/c"),
        make_fetch(5, "/a", "A" * 200),
        make_fetch(6, "/c", "c" * 200),
    ]
    refresh_df = create_df(spark, "site_pages", initial_fetches + new_fetches)
    crawl_and_ingest(
        create_df(spark, "site_pages", [*initial_fetches, other_site_fetch]), kb
    )
    assert collect_sorted_tuples(
        crawl_and_ingest(refresh_df, kb).changes,
        "url",
        "action",
        "version",
        "stored_chunks",
    ) == [
        (SITE, "unchanged", 1, 1),
        (f"{SITE}/a", "updated", 2, 1),
        (f"{SITE}/b", "removed", None, 0),
        (f"{SITE}/c", "added", 1, 1),
    ]
    assert kb.store.read_last_written("vectors").count() == 2
    version = kb.store.version
    crawl_and_ingest(refresh_df, kb)
    assert kb.store.version == version and collect_sorted_tuples(
        kb.vectors(), "text"
    ) == [(letter * 200,) for letter in "Acox"]


def test_incremental_refresh_matches_full_crawl(spark, sample_folder):
    ingested_pages = [
        row
        for row in brute_force.crawl_and_ingest_site(sample_folder)
        if row["status"] != "rejected"
    ]
    active_df = refresh_site_documents(spark, sample_folder).filter(
        "action != 'removed'"
    )
    expected = sorted(
        (row["base_url"], row["url"], row["title"], row["status"], row["chunk_count"])
        for row in ingested_pages
    )
    assert (
        collect_sorted_tuples(
            active_df, "base_url", "url", "title", "status", "stored_chunks"
        )
        == expected
    )
