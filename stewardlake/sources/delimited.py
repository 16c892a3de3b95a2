"""Read delimited files into a typed schema, matching columns by header name."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from stewardlake.functions.cleaning import NULL_MARKERS
from stewardlake.sources.formats import PIPE_DELIMITED, FileFormat
from stewardlake.sources.large_files import read_as_text


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: FileFormat = PIPE_DELIMITED,
    required: Collection[str] = (),
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read delimited files into `schema` regardless of column order, ignoring extra columns.

    Spark applies an explicit schema by position, so columns are read as strings and cast by name. A missing column
    raises immediately. A malformed number, or a null in a `required` column, fails the job that reads that column.
    """
    raw_df = read_as_text(spark, paths, file_format)
    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"Columns {missing_cols} are missing from {', '.join(paths)}")
    raw_df = raw_df.select(*schema.names)
    if null_markers:
        raw_df = raw_df.replace(list(null_markers), None)
    return raw_df.selectExpr(
        *(
            f"{_build_cast_expr(field, field.name in required)} AS `{field.name}`"
            for field in schema
        )
    )


def _build_cast_expr(field: StructField, required: bool) -> str:
    column = f"`{field.name}`"
    when_null = (
        f"raise_error('Missing value in required column {field.name}')"
        if required
        else "NULL"
    )
    if isinstance(field.dataType, StringType):
        return f"coalesce({column}, {when_null})"
    value = f"try_cast({column} AS {field.dataType.simpleString()})"
    # Casts accept 'NaN' and 'Infinity'; requiring abs(value) < infinity rejects both.
    is_valid = (
        f"abs({value}) < double('inf')"
        if isinstance(field.dataType, FractionalType)
        else f"{value} IS NOT NULL"
    )
    when_malformed = (
        f"raise_error('Malformed value in column {field.name}: ' || {column})"
    )
    return f"CASE WHEN {column} IS NULL THEN {when_null} WHEN {is_valid} THEN {value} ELSE {when_malformed} END"
