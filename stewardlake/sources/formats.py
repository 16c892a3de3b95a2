"""File formats, configured for lossless write/read round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file source and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write `df` to a folder that must not already exist."""
        df.write.format(self.name).options(**self.options).save(
            path, partitionBy=list(partition_by) or None
        )

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read files or folders, inferring the schema if none is given."""
        return (
            spark.read.format(self.name)
            .options(**self.options)
            .load(list(paths), schema=schema)
        )


def build_delimited_format(separator: str) -> FileFormat:
    """Build a delimited UTF-8 format with a header, RFC 4180 quoting and empty fields for nulls.

    Values may contain line breaks, so Spark reads each file in one task. Use `read_delimited` for external files.
    """
    return FileFormat(
        "csv",
        {
            "sep": separator,
            "header": "true",
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            # Validate every file's header to reject files with a different column order.
            "enforceSchema": "false",
            "mode": "FAILFAST",
        },
    )


PARQUET = FileFormat("parquet")
# For large intermediate tables: string keys such as UUIDs take about half as much space as with the default codec.
DENSE_PARQUET = FileFormat("parquet", {"compression": "zstd"})
TEXT_LINES = FileFormat("text")
COMMA_DELIMITED = build_delimited_format(",")
PIPE_DELIMITED = build_delimited_format("|")
JSON_LINES = FileFormat(
    "json",
    {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    },
)
GZIPPED_JSON_LINES = FileFormat("json", {**JSON_LINES.options, "compression": "gzip"})
