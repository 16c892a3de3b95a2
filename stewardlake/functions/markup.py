"""Extract the title, visible text and links from HTML pages in a single pass of the standard library parser."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from stewardlake.functions.text import WHITE_SPACE
from stewardlake.functions.urls import resolve_link
from stewardlake.schemas import INT, TEXT, struct

# Elements excluded from the page text. Links inside them are still extracted.
HIDDEN_ELEMENTS = ("script", "style", "nav", "footer")

PAGE_SCHEMA = struct(
    title=TEXT, text=TEXT, links=ArrayType(struct(target=TEXT, link_count=INT))
)

# Decimal character references that may be too long for Python to convert. Truncating them to eight significant
# digits is safe because such values are already outside the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def parse_page(body: Column, url: Column, base_url: Column) -> Column:
    """Parse a UTF-8 HTML page into a (title, text, links) struct, or null if `body` is null.

    `links` has one (target, link_count) entry for each absolute URL that starts with `base_url`.
    """
    page_type = to_arrow_type(PAGE_SCHEMA)

    @arrow_udf(PAGE_SCHEMA)
    def parse_pages(bodies: pa.Array, urls: pa.Array, base_urls: pa.Array) -> pa.Array:
        pages = zip(bodies.to_pylist(), urls.to_pylist(), base_urls.to_pylist())
        return pa.array(
            [
                None if body is None else read_page(body, url, base)
                for body, url, base in pages
            ],
            page_type,
        )

    # Mark the UDF nondeterministic, or Catalyst inlines it into every filter on its result and parses each page twice.
    return parse_pages.asNondeterministic()(body, url, base_url)


def read_page(body: bytes, url: str, base_url: str) -> dict:
    """Extract the title, text and links from one page. Unrecognized markup is skipped like a comment."""
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", body.decode("utf-8", "replace")))
    parser.close()
    parser.end_run()
    link_counts = Counter(resolve_link(url, href) for href in parser.hrefs)
    links = [link for link in link_counts.items() if link[0].startswith(base_url)]
    return {"title": parser.title, "text": "\n".join(parser.runs), "links": links}


class _PageParser(HTMLParser):
    """HTML parser that collects visible text nodes, the first title and every anchor's href."""

    def __init__(self) -> None:
        super().__init__()
        self.title: str | None = None
        self.runs: list[str] = []
        self.hrefs: list[str] = []
        self._pieces: list[str] = []
        self._hidden: list[str] = []
        self._in_title = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_run()
        if tag == "a":
            self.hrefs += [value or "" for name, value in attrs if name == "href"][:1]
        elif tag in HIDDEN_ELEMENTS:
            self._hidden.append(tag)
        elif tag == "title" and self.title is None:
            self.title, self._in_title = "", True

    def handle_endtag(self, tag: str) -> None:
        self.end_run()
        if tag == "title":
            self._in_title = False
        elif tag in self._hidden:
            while self._hidden.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """End any marked section other than closed CDATA at the next '>', as browsers do; the base parser aborts."""
        if (
            self.rawdata.startswith("<![CDATA[", i)
            and (end := super().parse_marked_section(i, report)) >= 0
        ):
            return end
        return self.parse_bogus_comment(i)

    def end_run(self, _markup: str = "") -> None:
        """Flush the buffered text node, which may have arrived over several `handle_data` calls."""
        text = "".join(self._pieces)
        self._pieces.clear()
        if self._in_title:
            self.title += text
        if not self._hidden and (visible_text := text.strip(WHITE_SPACE)):
            self.runs.append(visible_text)

    handle_comment = handle_decl = handle_pi = unknown_decl = end_run
