"""Validation of document service requests. Invalid requests are kept and flagged with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from stewardlake.functions.text import file_suffix, null_if_empty
from stewardlake.functions.urls import DEFAULT_LANGUAGE

# Supported request types, document types and file suffixes.
FILE_REQUEST_TYPES = ("upload", "update")
OTHER_REQUEST_TYPES = ("delete", "get")
DOC_TYPES = ("protocol", "faq", "form", "article", "other")
DEFAULT_DOC_TYPE = "other"
PDF_SUFFIX = ".pdf"
TEXT_SUFFIXES = (".txt", ".md")

# Requests are applied in this order, regardless of arrival order.
REQUEST_ORDER = ("requested_at", "request_id")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add suffix, size_bytes, is_pdf and reject_reason, and fill in the default language and doc_type for uploads.

    An existing `is_pdf` column is preserved, since a source such as a web server can be more reliable than the suffix.
    """
    request_type = col("request_type")
    suffix = file_suffix(col("filename"))
    is_upload = request_type == "upload"
    reject_reason = (
        when(request_type.isin(*OTHER_REQUEST_TYPES), None)
        .when(~request_type.isin(*FILE_REQUEST_TYPES), "bad_request_type")
        .when(col("file_bytes").isNull(), "no_file")
        .when(is_upload & null_if_empty(col("title")).isNull(), "no_title")
        .when(~col("doc_type").isin("", *DOC_TYPES), "bad_doc_type")
        .when(~suffix.isin(PDF_SUFFIX, *TEXT_SUFFIXES), "bad_suffix")
    )
    defaults = {
        name: when(is_upload & null_if_empty(col(name)).isNull(), default).otherwise(
            col(name)
        )
        for name, default in {
            "language": DEFAULT_LANGUAGE,
            "doc_type": DEFAULT_DOC_TYPE,
        }.items()
    }
    return requests.withColumns(
        {
            **defaults,
            "suffix": suffix,
            "size_bytes": length("file_bytes").cast("bigint"),
            "is_pdf": (
                col("is_pdf") if "is_pdf" in requests.columns else suffix == PDF_SUFFIX
            ),
            "reject_reason": reject_reason,
        }
    )
