"""Site jobs over a folder of Parquet tables. Any output is written to a new subfolder of the shared folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.session import scratch_folder
from stewardlake.site import crawl, pages
from stewardlake.sources.tables import Tables

FIRST_CRAWL_END = datetime(2026, 4, 8)


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetched page's internal links as absolute URLs."""
    return pages.extract_page_links(_read_parsed_fetches(spark, folder)).drop(
        "base_url"
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visible text of each fetched page that meets the minimum length."""
    return pages.extract_page_texts(_read_parsed_fetches(spark, folder)).select(
        "fetch_id", "url", "text", "char_count"
    )


def pages_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upload metadata (filename, title, language and document type) for each page or PDF."""
    documents = pages.build_page_documents(_read_parsed_fetches(spark, folder))
    return documents.select(
        "fetch_id", "url", "filename", "title", "language", "doc_type"
    )


def reachable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every URL reachable from each site's start URL, with its link depth."""
    return crawl.find_reachable_pages(Tables(spark, folder)["site_pages"])


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's broken internal links, with the number of referring pages."""
    return pages.find_broken_links(
        pages.parse_fetches(
            pages.get_latest_fetches(Tables(spark, folder)["site_pages"])
        )
    )


def crawl_and_ingest_site(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every reachable page and PDF into a new knowledge base and return the ingestion status of each."""
    kb = KnowledgeBase(spark, scratch_folder(spark, "knowledge-base"))
    return crawl.crawl_and_ingest(Tables(spark, folder)["site_pages"], kb).documents


def refresh_site_documents(
    spark: SparkSession, folder: str, first_crawl_end: datetime = FIRST_CRAWL_END
) -> DataFrame:
    """Ingest fetches before `first_crawl_end`, then refresh from all fetches and return the action taken per page."""
    kb = KnowledgeBase(spark, scratch_folder(spark, "knowledge-base"))
    fetches = Tables(spark, folder)["site_pages"]
    crawl.crawl_and_ingest(
        fetches.filter(f"fetched_at < TIMESTAMP_NTZ '{first_crawl_end}'"), kb
    )
    return crawl.crawl_and_ingest(fetches, kb).changes


def _read_parsed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return pages.parse_fetches(
        Tables(spark, folder)["site_pages"].dropDuplicates(["fetch_id"])
    )
