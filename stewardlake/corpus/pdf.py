"""Page readers: functions that extract per-page text from PDF bytes and raise if the file is unreadable.

PDF parsing is delegated to a library chosen by the caller. Jobs never auto-detect a reader from installed packages.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Sequence

PageReader = Callable[[bytes], Sequence[str]]

_PLAIN_PAGE = re.compile(
    r"\s*BT /\w+ [\d.]+ Tf [\d.]+ TL [\d.]+ [\d.]+ Td\s+((?:\([ -'*-\[\]-~]*\) Tj T\*\s+)*)ET\s*",
    re.ASCII,
)
# PDF features that make the text differ from the raw page streams, or add text from outside them.
_UNSUPPORTED_PDF_FEATURES = re.compile(
    r"/(?:Encrypt|Filter|Encoding|ToUnicode|XObject|Annots|Prev)\b"
)


def read_pages_with_pypdf(content: bytes) -> list[str]:
    """Read any PDF with the optional pypdf package, which must be installed on the executors."""
    from pypdf import PdfReader

    return [page.extract_text() or "" for page in PdfReader(io.BytesIO(content)).pages]


def read_plain_pages(content: bytes) -> list[str]:
    """Read PDFs with uncompressed, single-column ASCII pages. This is a minimal offline reader for experimentation.

    Every page must match that layout exactly. Any other file is rejected, so text is never partially extracted.
    """
    text = content.decode("latin-1")
    if not text.startswith("%PDF-") or not text.rstrip().endswith("%%EOF"):
        raise ValueError("Not a complete PDF file")
    streams = dict(
        re.findall(
            r"(?s)(?<!\d)(\d+) 0 obj\s*<<[^<>]*>>\s*stream\r?\n(.*?)endstream", text
        )
    )
    stream_id_by_page = dict(
        re.findall(r"(?<!\d)(\d+) 0 obj\s*<< /Type /Page .*?/Contents (\d+) 0 R", text)
    )
    page_lists = re.findall(r"/Kids \[([\d R]*)\]", text)
    page_ids = re.findall(r"(\d+) 0 R", "".join(page_lists))
    pages = [
        _PLAIN_PAGE.fullmatch(streams.get(stream_id_by_page.get(page_id), ""))
        for page_id in page_ids
    ]
    if len(page_lists) != 1 or not all(pages) or _UNSUPPORTED_PDF_FEATURES.search(text):
        raise ValueError("This PDF needs a full page reader")
    return ["\n".join(re.findall(r"\((.*?)\)", page[1])) for page in pages]
