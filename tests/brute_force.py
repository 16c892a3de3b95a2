"""Row-by-row reference implementations of the knowledge-base and site jobs, used to verify the Spark results."""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter
from urllib.parse import urljoin, urlsplit

from tests.support import Record, read_records

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_FIELDS = ("title", "language", "doc_type")


def decode_text(content: bytes) -> str:
    return content.decode("utf-8", "replace").strip(_WHITESPACE)


def get_file_suffix(filename: str | None) -> str:
    stem, _, extension = (filename or "").rpartition(".")
    return f".{extension.lower()}" if stem and extension else ""


def split_into_chunks(
    text: str,
    chunk_size: int = 512,
    overlap: int = 50,
    separators=("\n\n", "\n", ". ", " "),
) -> list[str]:
    matching_separators = [separator for separator in separators if separator in text]
    if matching_separators:
        head, *rest = text.split(matching_separators[0])
        segments = [head] + [matching_separators[0] + segment for segment in rest]
    else:
        segments = list(text)
    chunks, buffer = [], []
    for segment in filter(None, segments):
        if len(segment) >= chunk_size:
            chunks += [
                "".join(buffer),
                *split_into_chunks(
                    segment, chunk_size, overlap, matching_separators[1:]
                ),
            ]
            buffer = []
            continue
        if len("".join(buffer)) + len(segment) > chunk_size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, chunk_size - len(segment)):
                del buffer[0]
        buffer.append(segment)
    return [
        chunk.strip(_WHITESPACE)
        for chunk in [*chunks, "".join(buffer)]
        if chunk.strip(_WHITESPACE)
    ]


def read_sorted_requests(folder: str, *request_types: str) -> list[Record]:
    unique_requests = {
        row["request_id"]: row for row in read_records(folder, "document_requests")
    }.values()
    matching_requests = [
        row for row in unique_requests if row["request_type"] in request_types
    ]
    return sorted(
        matching_requests, key=lambda row: (row["requested_at"], row["request_id"])
    )


def _read_text_files(folder: str) -> list[Record]:
    return [
        {**row, "text": decode_text(row["file_bytes"])}
        for row in read_sorted_requests(folder, "upload", "update")
        if row["file_bytes"] is not None
        and get_file_suffix(row["filename"]) in (".txt", ".md")
    ]


def extract_document_text(folder: str) -> list[Record]:
    return [
        {
            "request_id": row["request_id"],
            "doc_id": row["doc_id"],
            "text": row["text"],
            "char_count": len(row["text"]),
        }
        for row in _read_text_files(folder)
    ]


def chunk_documents(folder: str) -> list[Record]:
    return [
        {name: row[name] for name in ("request_id", "doc_id", "language", "doc_type")}
        | {
            "chunk_index": index,
            "chunk_id": f"{row['doc_id']}::chunk::{index}",
            "text": chunk,
        }
        for row in _read_text_files(folder)
        for index, chunk in enumerate(split_into_chunks(row["text"]))
    ]


def upsert_vectors(folder: str) -> list[Record]:
    chunks = chunk_documents(folder)
    latest_request_ids = {chunk["doc_id"]: chunk["request_id"] for chunk in chunks}
    points = {
        row["chunk_id"]: {**row, "outcome": "kept"}
        for row in read_records(folder, "chunk_vectors")
    }
    for chunk in chunks:
        if chunk["request_id"] == latest_request_ids[chunk["doc_id"]]:
            points[chunk["chunk_id"]] = {
                **chunk,
                "outcome": "replaced" if chunk["chunk_id"] in points else "inserted",
            }
    return [
        {
            name: point[name]
            for name in ("chunk_id", "doc_id", "chunk_index", "text", "outcome")
        }
        | {"point_id": str(uuid.uuid5(uuid.NAMESPACE_DNS, chunk_id))}
        for chunk_id, point in points.items()
    ]


def _is_valid(request: Record) -> bool:
    return (
        request["file_bytes"] is not None
        and bool(request["title"] or request["request_type"] == "update")
        and request["doc_type"]
        in (None, "", "protocol", "faq", "form", "article", "other")
        and get_file_suffix(request["filename"]) in (".pdf", ".txt", ".md")
    )


def replay_requests(folder: str, *request_types: str) -> list[Record]:
    """Replay requests of the given types chronologically and return the catalog with each document's stored_chunks."""
    catalog = {row["id"]: row for row in read_records(folder, "document_catalog")}
    doc_id_by_chunk = {
        row["chunk_id"]: row["doc_id"] for row in read_records(folder, "chunk_vectors")
    }
    for request in read_sorted_requests(folder, *request_types):
        doc_id, request_type = request["doc_id"], request["request_type"]
        if (doc_id in catalog) == (request_type == "upload") or not (
            request_type == "delete" or _is_valid(request)
        ):
            continue
        doc_id_by_chunk = {
            chunk_id: chunk_doc_id
            for chunk_id, chunk_doc_id in doc_id_by_chunk.items()
            if chunk_doc_id != doc_id
        }
        if request_type == "delete":
            del catalog[doc_id]
            continue
        defaults = {
            "id": doc_id,
            "language": "en",
            "doc_type": "other",
            "version": 0,
            "created_at": request["requested_at"],
        }
        document = catalog.setdefault(doc_id, defaults)
        is_pdf = get_file_suffix(request["filename"]) == ".pdf"
        document.update(
            {name: request[name] for name in _FIELDS if request[name]},
            filename=request["filename"],
            version=document["version"] + 1,
            status="failed" if is_pdf else "ingested",
            chunk_count=(
                0
                if is_pdf
                else len(split_into_chunks(decode_text(request["file_bytes"])))
            ),
            updated_at=request["requested_at"],
        )
        doc_id_by_chunk |= {
            f"{doc_id}::chunk::{index}": doc_id
            for index in range(document["chunk_count"])
        }
    chunk_counts = Counter(doc_id_by_chunk.values())
    return [
        {**document, "stored_chunks": chunk_counts[doc_id]}
        for doc_id, document in catalog.items()
    ]


def ingest_documents(folder: str) -> list[Record]:
    existing_ids = {row["id"] for row in read_records(folder, "document_catalog")}
    return [
        document
        for document in replay_requests(folder, "upload")
        if document["id"] not in existing_ids
    ]


def update_documents(folder: str) -> list[Record]:
    return replay_requests(folder, "update")


def _parse_fetch(fetch: Record) -> Record:
    """Return the fetch with its title, text and links, extracted with regexes rather than an HTML parser."""
    content_type = "" if fetch["body"] is None else fetch["content_type"] or ""
    page = {
        **fetch,
        "is_pdf": "application/pdf" in content_type,
        "title": "",
        "text": "",
        "links": Counter(),
    }
    if page["is_pdf"] or "text/html" not in content_type:
        return page
    markup = re.sub(
        r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>",
        "<br>",
        fetch["body"].decode("utf-8", "replace"),
    )
    hrefs = [
        html.unescape(href)
        for _, href in re.findall(r"""(?is)<a\s[^>]*?href=(["'])(.*?)\1""", markup)
    ]
    page["links"] = Counter(
        url
        for href in hrefs
        if (url := urljoin(fetch["url"], href)).startswith(fetch["base_url"])
    )
    page["title"] = html.unescape(
        "".join(re.findall(r"(?is)<title>(.*?)</title>", markup)[:1])
    )
    innermost_boilerplate = re.compile(
        r"(?is)<(nav|footer)\b(?:(?!<(?:nav|footer)\b).)*?</\1>"
    )
    while innermost_boilerplate.search(markup):
        markup = innermost_boilerplate.sub("<br>", markup)
    text_nodes = (
        html.unescape(node).strip(_WHITESPACE)
        for node in re.split(r"<[!/a-zA-Z][^>]*>", markup)
    )
    page["text"] = "\n".join(filter(None, text_nodes))
    return page


def _read_pages(folder: str) -> list[Record]:
    unique_fetches = {
        row["fetch_id"]: row for row in read_records(folder, "site_pages")
    }.values()
    return [
        _parse_fetch(row)
        for row in sorted(
            unique_fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
    ]


def _read_latest_pages(folder: str) -> dict[tuple[str, str], Record]:
    return {(page["base_url"], page["url"]): page for page in _read_pages(folder)}


def page_links(folder: str) -> list[Record]:
    return [
        {
            "fetch_id": page["fetch_id"],
            "url": page["url"],
            "target": target,
            "link_count": count,
        }
        for page in _read_pages(folder)
        for target, count in page["links"].items()
    ]


def page_text(folder: str) -> list[Record]:
    return [
        {
            "fetch_id": page["fetch_id"],
            "url": page["url"],
            "text": page["text"],
            "char_count": len(page["text"]),
        }
        for page in _read_pages(folder)
        if len(page["text"]) >= 200
    ]


def _get_upload_fields(page: Record) -> Record | None:
    path = urlsplit(page["url"]).path.strip("/")
    language = next(
        (
            code
            for code in ("fr", "es", "ru", "ar", "ja")
            if f"{path}/".startswith(f"{code}/")
        ),
        "en",
    )
    if page["is_pdf"]:
        filename = page["url"].rsplit("/", 1)[-1]
        return {
            "filename": filename,
            "title": filename,
            "language": language,
            "doc_type": "protocol",
        }
    if len(page["text"]) >= 200:
        filename = f"{path.replace('/', '_') or 'index'}.txt"
        return {
            "filename": filename,
            "title": page["title"] or filename,
            "language": language,
            "doc_type": "faq",
        }
    return None


def pages_to_documents(folder: str) -> list[Record]:
    return [
        {"fetch_id": page["fetch_id"], "url": page["url"], **fields}
        for page in _read_pages(folder)
        if (fields := _get_upload_fields(page))
    ]


def reachable_pages(folder: str) -> list[Record]:
    pages, rows = _read_latest_pages(folder), []
    for site in {site for site, _ in pages}:
        visited, frontier, depth = set(), {site}, 0
        while frontier:
            frontier_pages = {
                url: pages.get((site, url), {"fetch_id": None, "links": []})
                for url in frontier
            }
            rows += [
                {
                    "base_url": site,
                    "url": url,
                    "depth": depth,
                    "fetch_id": page["fetch_id"],
                }
                for url, page in frontier_pages.items()
            ]
            visited |= frontier
            frontier, depth = {
                target for page in frontier_pages.values() for target in page["links"]
            } - visited, depth + 1
    return rows


def broken_links(folder: str) -> list[Record]:
    pages = _read_latest_pages(folder)
    referrers = {}
    rows = []
    for (site, url), page in pages.items():
        for target in page["links"]:
            referrers.setdefault((site, target), []).append(url)
    for (site, target), urls in referrers.items():
        page = pages.get((site, target))
        if page is None or page["http_status"] is None or page["http_status"] >= 400:
            problem = (
                "not_fetched"
                if page is None
                else "no_response" if page["http_status"] is None else "http_error"
            )
            referrer_stats = {"referring_pages": len(urls), "first_referrer": min(urls)}
            rows.append(
                {
                    "base_url": site,
                    "target": target,
                    "problem": problem,
                    **referrer_stats,
                }
            )
    return rows


def crawl_and_ingest_site(folder: str) -> list[Record]:
    """Return the expected crawl results, omitting doc_id because its values are implementation-defined."""
    pages, rows = _read_latest_pages(folder), []
    for reachable_page in reachable_pages(folder):
        page = pages.get((reachable_page["base_url"], reachable_page["url"]))
        if page and (fields := _get_upload_fields(page)):
            is_supported = get_file_suffix(fields["filename"]) in (
                ".pdf",
                ".txt",
                ".md",
            )
            status = (
                "rejected"
                if not is_supported
                else "failed" if page["is_pdf"] else "ingested"
            )
            outcome = {
                "status": status,
                "chunk_count": len(split_into_chunks(page["text"])),
            }
            rows.append(
                {"base_url": page["base_url"], "url": page["url"], **fields, **outcome}
            )
    return rows
