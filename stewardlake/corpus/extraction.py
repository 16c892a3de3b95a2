"""Extract text from files and split it into chunks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode, when
from pyspark.sql.pandas.types import to_arrow_type

from stewardlake.corpus.pdf import PageReader
from stewardlake.functions.batching import Outcome
from stewardlake.functions.identifiers import chunk_id
from stewardlake.functions.splitting import Splitter
from stewardlake.functions.text import decode_utf8, strip_white_space
from stewardlake.operators.sizing import limit_arrow_batch_size
from stewardlake.schemas import TEXT, struct

PAGE_BREAK = "\n\n"

_PDF_TEXT_SCHEMA = struct(text=TEXT, error=TEXT)
# PDF libraries raise many exception types for corrupt files, but these always indicate an environment problem.
_READER_UNAVAILABLE_ERRORS = (ImportError, ConnectionError, TimeoutError)


def extract_text(files: DataFrame, page_reader: PageReader | None = None) -> DataFrame:
    """Replace file_bytes with stripped `text`, or an `error` if the file is unreadable. Requires an `is_pdf` column.

    Text files are decoded in the JVM and never fail. Only PDFs are sent to Python; without a reader they all fail.
    """
    is_pdf = col("is_pdf")
    content = col("file_bytes")
    if page_reader is None:
        pdf_result = expr(
            "struct(string(NULL) AS text, 'No PDF page reader was supplied' AS error)"
        )
    else:
        pdf_result = _extract_pdf_text(when(is_pdf, content), page_reader)
    text = strip_white_space(
        when(is_pdf, col("pdf.text")).otherwise(decode_utf8(content))
    )
    columns = {"text": text, "error": when(is_pdf, col("pdf.error"))}
    return (
        files.withColumn("pdf", pdf_result)
        .withColumns(columns)
        .drop("pdf", "file_bytes")
    )


def chunk_texts(texts: DataFrame, splitter: Splitter = Splitter()) -> DataFrame:
    """Explode `text` into one row per chunk, adding chunk_index and chunk_id and preserving the other columns."""
    limit_arrow_batch_size(texts.sparkSession)
    other_columns = [name for name in texts.columns if name != "text"]
    chunks = texts.select(
        *other_columns,
        posexplode(splitter.chunks(col("text"))).alias("chunk_index", "text"),
    )
    return chunks.withColumn("chunk_id", chunk_id(col("doc_id"), col("chunk_index")))


def _extract_pdf_text(content: Column, page_reader: PageReader) -> Column:
    result_type = to_arrow_type(_PDF_TEXT_SCHEMA)

    def read_pdf(file_bytes: bytes | None) -> Outcome:
        try:
            return Outcome(
                (
                    None
                    if file_bytes is None
                    else PAGE_BREAK.join(page_reader(file_bytes))
                ),
                None,
            )
        except _READER_UNAVAILABLE_ERRORS:
            raise
        except Exception as error:
            return Outcome(None, f"{type(error).__name__}: {error}")

    @arrow_udf(_PDF_TEXT_SCHEMA)
    def read_pdfs(files: pa.Array) -> pa.Array:
        return pa.array(list(map(read_pdf, files.to_pylist())), result_type)

    return read_pdfs.asNondeterministic()(content)
