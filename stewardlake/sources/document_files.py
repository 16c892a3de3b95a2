"""Read a folder of files as upload requests for the knowledge base."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, substring_index, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from stewardlake.functions.identifiers import uuid5
from stewardlake.operators.sizing import get_max_split_bytes
from stewardlake.schemas import BOOLEAN, BYTES, LONG, TEXT, extend_schema, struct
from stewardlake.session import materialize
from stewardlake.sources.filesystem import Folder, resolve_task_filesystem

_DIR_ENTRY_SCHEMA = struct(name=TEXT, is_folder=BOOLEAN, size=LONG, modified=LONG)
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_BYTES_PER_OPEN = 1 << 16


def read_document_files(
    spark: SparkSession,
    folder: str,
    language: str | None = None,
    doc_type: str | None = None,
) -> DataFrame:
    """Return one upload request per file under `folder`, using the filename as the title.

    Document IDs are derived from paths, so they are stable across scans. Empty and hidden files are included;
    downstream validation rejects unsupported files with a reason.
    """
    root = Folder(spark, folder).path

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_task_filesystem(root)
        for entry in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            with filesystem.open_input_stream(
                path + entry["name"][0].as_py(), compression=None
            ) as stream:
                yield entry.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    listing = _list_files(spark, root)
    cost_bytes = listing.agg(F.sum(col("size") + _BYTES_PER_OPEN)).first()[0] or 0
    files = listing.repartition(
        1 + cost_bytes // get_max_split_bytes(spark), "name"
    ).mapInArrow(read_contents, extend_schema(_DIR_ENTRY_SCHEMA, content=BYTES))
    path = concat(lit(root), "name")
    filename = substring_index("name", "/", -1)
    return files.select(
        xxhash64(path, "modified").alias("request_id"),
        expr(
            "timestampadd(MICROSECOND, modified, TIMESTAMP_NTZ '1970-01-01') AS requested_at"
        ),
        lit("upload").alias("request_type"),
        uuid5(path, uuid.NAMESPACE_URL).alias("doc_id"),
        filename.alias("filename"),
        filename.alias("title"),
        lit(language).cast("string").alias("language"),
        lit(doc_type).cast("string").alias("doc_type"),
        col("content").alias("file_bytes"),
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files breadth-first on the executors. Spark's built-in listing skips empty and hidden files."""
    schema = to_arrow_schema(_DIR_ENTRY_SCHEMA)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_task_filesystem(root)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [
                (
                    f"{name}/{entry.base_name}",
                    entry.type == FileType.Directory,
                    entry.size,
                    entry.mtime_ns or 0,
                )
                for entry in filesystem.get_file_info(FileSelector(path + name))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(schema)))

    levels = []
    folders = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    while not folders.isEmpty():
        levels.append(
            materialize(
                folders.repartition("name").mapInArrow(list_folders, _DIR_ENTRY_SCHEMA)
            )
        )
        folders = levels[-1].where("is_folder")
    modified_micros = expr("modified DIV 1000000 * 1000")
    return (
        reduce(DataFrame.union, levels)
        .where("NOT is_folder")
        .withColumn("modified", modified_micros)
    )
