"""URL helpers with minimal normalization: case, query strings, fragments and trailing slashes are preserved."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_extract, substring_index, when

# Language codes recognized in the first path segment. All other URLs default to English.
SITE_LANGUAGES = ("fr", "es", "ru", "ar", "ja")
DEFAULT_LANGUAGE = "en"

# Captures scheme, authority, path, query and fragment, each with its delimiter (based on RFC 3986, appendix B).
_URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_URL = re.compile(_URL_PARTS)


def url_path(url: Column) -> Column:
    """Extract the path without surrounding slashes. Unlike `parse_url`, this accepts invalid characters like spaces."""
    return btrim(regexp_extract(url, _URL_PARTS, 3), lit("/"))


def page_language(url: Column) -> Column:
    """Infer the page language from the URL's first path segment."""
    segment = substring_index(url_path(url), "/", 1)
    return when(segment.isin(*SITE_LANGUAGES), segment).otherwise(DEFAULT_LANGUAGE)


def resolve_link(page_url: str, href: str) -> str:
    """Resolve `href` to an absolute URL according to RFC 3986, section 5.2.

    `urljoin` is unsuitable because it drops empty queries, fragments and path segments, which merges distinct URLs.
    """
    scheme, authority, path, query, fragment = _URL.match(
        href.strip(" \t\n\f\r")
    ).groups("")
    if not scheme:
        scheme, page_authority, page_path, page_query, _ = _URL.match(page_url).groups(
            ""
        )
        if not authority:
            authority = page_authority
            if not path:
                return scheme + authority + page_path + (query or page_query) + fragment
            if not path.startswith("/"):
                path = page_path.rpartition("/")[0] + "/" + path
    return scheme + authority + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    segments = path.split("/")
    resolved_segments = segments[:1]
    for segment in segments[1:]:
        if segment not in (".", ".."):
            resolved_segments.append(segment)
        elif segment == ".." and len(resolved_segments) > 1:
            resolved_segments.pop()
    return "/".join(resolved_segments) + ("/" if segments[-1] in (".", "..") else "")
