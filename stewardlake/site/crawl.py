"""Traverse each site's link graph from its start URL using stored fetches, and ingest the reachable pages."""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit, sha2, to_json

from stewardlake.corpus.catalog import with_stored_chunk_count
from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.corpus.maintenance import (
    to_pending_catalog_rows,
    build_delete_changes,
    with_files,
)
from stewardlake.corpus.validation import validate_requests
from stewardlake.functions.identifiers import uuid5
from stewardlake.operators.reachability import shortest_depths
from stewardlake.schemas import TEXT, struct
from stewardlake.session import materialize
from stewardlake.site.pages import (
    PAGE_KEY,
    get_latest_fetches,
    build_page_documents,
    extract_page_links,
    parse_fetches,
)
from stewardlake.sources.store import delete, upsert

log = logging.getLogger(__name__)

# Tracks the pages in the knowledge base, each with a digest of its title, document type and content.
CRAWLED_PAGES = "crawled_pages"

_METADATA_COLUMNS = ("filename", "title", "language", "doc_type")


class Crawl(NamedTuple):
    """The result of a crawl, read back from the knowledge base.

    `documents` lists each reachable page or PDF with its doc_id, status and chunk_count. `changes` lists each
    previously or currently stored page with its `action`: added, updated, removed or unchanged. `visited_urls`
    includes dead links.
    """

    documents: DataFrame
    changes: DataFrame
    visited_urls: int


def find_reachable_urls(pages: DataFrame) -> DataFrame:
    """Return (base_url, url, depth) for every URL reachable from its site's start URL.

    `pages` should contain materialized, parsed fetches.
    """
    seeds = pages.selectExpr("base_url AS graph", "base_url AS node")
    # Drop links to the start URL: they add no new nodes, and nearly every page has one, which would create a hot key.
    links = extract_page_links(pages).filter("target != base_url")
    edges = links.selectExpr("base_url AS graph", "url AS source", "target AS node")
    return shortest_depths(seeds, edges).toDF(*PAGE_KEY, "depth")


def find_reachable_pages(fetches: DataFrame) -> DataFrame:
    """Run `find_reachable_urls` on each URL's latest fetch and add its fetch_id, which is null for unfetched URLs."""
    pages = materialize(
        parse_fetches(get_latest_fetches(fetches)).select(
            *PAGE_KEY, "fetch_id", "links"
        )
    )
    return find_reachable_urls(pages).join(pages.drop("links"), list(PAGE_KEY), "left")


def crawl_and_ingest(fetches: DataFrame, kb: KnowledgeBase) -> Crawl:
    """Sync the knowledge base with the latest fetch of every reachable page and PDF in a single commit.

    Document IDs are derived from URLs. A change to a page's title, type or visible content creates a new version,
    and only new and changed pages are embedded. Stored pages missing from their site's crawl are deleted, so `fetches`
    must cover each site in full; sites absent from `fetches` are unaffected. The operation is idempotent.
    """
    kb.store.create(
        {CRAWLED_PAGES: struct(doc_id=TEXT, base_url=TEXT, url=TEXT, digest=TEXT)}
    )
    pages = materialize(parse_fetches(get_latest_fetches(fetches)))
    reachable_df = materialize(find_reachable_urls(pages))
    uploads = _to_upload_requests(
        build_page_documents(pages.join(reachable_df, list(PAGE_KEY), "left_semi"))
    )
    diff_df = materialize(
        _diff_against_stored_pages(
            uploads.filter("reject_reason IS NULL"),
            reachable_df.filter("depth = 0"),
            kb,
        )
    )

    changed_df = diff_df.filter("action IN ('added', 'updated')")
    removed_df = diff_df.filter("action = 'removed'")
    if not diff_df.filter("action != 'unchanged'").isEmpty():
        kb.store.commit(
            *build_delete_changes(removed_df),
            *kb.index(
                materialize(with_files(to_pending_catalog_rows(changed_df), uploads))
            ),
            delete(CRAWLED_PAGES, removed_df.select("doc_id")),
            upsert(
                CRAWLED_PAGES,
                changed_df.select("doc_id", *PAGE_KEY, "digest"),
                "doc_id",
            ),
        )

    stored_df = with_stored_chunk_count(kb.catalog(), kb.vectors()).selectExpr(
        "id AS doc_id", "struct(*) AS stored"
    )
    documents = uploads.join(stored_df, "doc_id", "left").selectExpr(
        *PAGE_KEY,
        "stored.id AS doc_id",
        *_METADATA_COLUMNS,
        "coalesce(stored.status, 'rejected') AS status",
        "int(coalesce(stored.stored_chunks, 0)) AS chunk_count",
    )
    changes = diff_df.join(stored_df, "doc_id", "left").selectExpr(
        *PAGE_KEY,
        "action",
        *(f"stored.{name}" for name in ("version", "title", "status")),
        "coalesce(stored.stored_chunks, 0) AS stored_chunks",
    )
    crawl = Crawl(documents, changes, reachable_df.count())
    log.info("The crawl visited %d URLs", crawl.visited_urls)
    return crawl


def _to_upload_requests(documents: DataFrame) -> DataFrame:
    content = concat(to_json(array("title", "doc_type")).cast("binary"), "file_bytes")
    uploads = documents.select(
        uuid5(to_json(array(*PAGE_KEY)), uuid.NAMESPACE_URL).alias("doc_id"),
        col("fetch_id").alias("request_id"),
        col("fetched_at").alias("requested_at"),
        lit("upload").alias("request_type"),
        sha2(content, 256).alias("digest"),
        *PAGE_KEY,
        *_METADATA_COLUMNS,
        "is_pdf",
        "file_bytes",
    )
    return validate_requests(uploads)


def _diff_against_stored_pages(
    uploads: DataFrame, sites: DataFrame, kb: KnowledgeBase
) -> DataFrame:
    """Diff the crawled and stored pages of `sites`, adding each page's `action` and next version. Drops file_bytes."""
    stored_df = kb.store.read(
        CRAWLED_PAGES, sites.select("base_url")
    ).withColumnRenamed("digest", "stored_digest")
    catalog = kb.catalog().selectExpr("id AS doc_id", "version", "created_at")
    action_expr = """
        CASE WHEN digest IS NULL THEN 'removed' WHEN version IS NULL THEN 'added'
             WHEN digest = stored_digest THEN 'unchanged' ELSE 'updated' END
    """
    joined_df = (
        uploads.drop("file_bytes")
        .join(stored_df, ["doc_id", *PAGE_KEY], "full")
        .join(catalog, "doc_id", "left")
    )
    return joined_df.withColumns(
        {
            "action": expr(action_expr),
            "version": expr("coalesce(version, 0) + 1"),
            "created_at": coalesce("created_at", "requested_at"),
        }
    )
