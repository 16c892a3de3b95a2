"""Parse fetched pages and extract their text and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    substring_index,
    translate,
    when,
)

from stewardlake.functions.markup import parse_page
from stewardlake.functions.text import null_if_empty
from stewardlake.functions.urls import page_language, url_path
from stewardlake.operators.keys import last_per_key
from stewardlake.operators.sizing import limit_arrow_batch_size, repartition_by_size

# Pages with less visible text than this are too short to be useful.
MIN_PAGE_CHARACTERS = 200

# Sort columns that order a URL's fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")
PAGE_KEY = ("base_url", "url")

_IS_PDF = "body IS NOT NULL AND contains(content_type, 'application/pdf')"
_IS_HTML = "contains(content_type, 'text/html') AND NOT contains(content_type, 'application/pdf')"

# Fetches come from a deduplication shuffle (distinct or latest), after which Spark starts one task per megabyte.
_PARSED_BYTES_PER_TASK = 1 << 17
_SHUFFLED_BYTES_PER_TASK = 1 << 20


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL within each site."""
    return last_per_key(fetches, PAGE_KEY, FETCH_ORDER)


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Add is_pdf and, for HTML pages, the title, text and links. The body is retained only for PDFs."""
    limit_arrow_batch_size(fetches.sparkSession)
    page = parse_page(expr(f"if({_IS_HTML}, body, NULL)"), col("url"), col("base_url"))
    metadata_cols = [name for name in fetches.columns if name != "body"]
    return (
        repartition_by_size(fetches, _PARSED_BYTES_PER_TASK, _SHUFFLED_BYTES_PER_TASK)
        .withColumn("page", page)
        .selectExpr(
            *metadata_cols,
            "page.*",
            f"({_IS_PDF}) IS TRUE AS is_pdf",
            f"if({_IS_PDF}, body, NULL) AS body",
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per parsed page and internal link `target`, with the number of anchors to it as link_count."""
    return pages.select("fetch_id", *PAGE_KEY, inline("links"))


def extract_page_texts(
    pages: DataFrame, min_characters: int = MIN_PAGE_CHARACTERS
) -> DataFrame:
    """Add char_count and keep the parsed pages with at least `min_characters` of visible text."""
    return pages.withColumn("char_count", length("text")).filter(
        col("char_count") >= min_characters
    )


def build_page_documents(
    pages: DataFrame, min_characters: int = MIN_PAGE_CHARACTERS
) -> DataFrame:
    """Keep PDFs and pages with enough text, adding filename, title, language, doc_type and file_bytes for upload."""
    url, is_pdf = col("url"), col("is_pdf")
    page_name = concat(
        coalesce(null_if_empty(translate(url_path(url), "/", "_")), lit("index")),
        lit(".txt"),
    )
    return (
        pages.filter(is_pdf | (length("text") >= min_characters))
        .withColumn(
            "filename", when(is_pdf, substring_index(url, "/", -1)).otherwise(page_name)
        )
        .withColumns(
            {
                "title": coalesce(null_if_empty(col("title")), "filename"),
                "language": page_language(url),
                "doc_type": expr("if(is_pdf, 'protocol', 'faq')"),
                "file_bytes": expr("if(is_pdf, body, binary(text))"),
            }
        )
    )


def find_broken_links(pages: DataFrame) -> DataFrame:
    """Return link targets that were never fetched or whose fetch failed, given each URL's latest parsed fetch."""
    # Emit each page's own status along with its links, so a single aggregation replaces a self-join, pages are
    # parsed once, and heavily linked targets are partially aggregated before the shuffle.
    status_expr = "struct(url AS target, string(NULL) AS referrer)"
    links_expr = "transform(coalesce(links, array()), link -> struct(link.target AS target, url AS referrer))"
    problem_expr = """
        CASE WHEN NOT was_fetched THEN 'not_fetched'
             WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error' END
    """
    return (
        pages.selectExpr(
            "base_url",
            "http_status",
            f"inline(array_append({links_expr}, {status_expr}))",
        )
        .groupBy("base_url", "target")
        .agg(
            expr("bool_or(referrer IS NULL) AS was_fetched"),
            expr("max(http_status) FILTER (WHERE referrer IS NULL) AS http_status"),
            count("referrer").alias("referring_pages"),
            F.min("referrer").alias("first_referrer"),
        )
        .selectExpr(
            "base_url",
            "target",
            f"{problem_expr} AS problem",
            "referring_pages",
            "first_referrer",
        )
        .filter("problem IS NOT NULL AND referring_pages > 0")
    )
