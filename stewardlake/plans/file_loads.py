"""One-off loads of delimited and JSON files into a table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, transform, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from stewardlake.functions.cleaning import clamp_minimum
from stewardlake.schemas import DOUBLE, INT, LONG, TEXT, struct
from stewardlake.session import run_concurrently
from stewardlake.sources.columnar_json import to_columnar_documents
from stewardlake.sources.delimited import read_delimited
from stewardlake.sources.formats import COMMA_DELIMITED, JSON_LINES, FileFormat
from stewardlake.sources.store import Step, Store, append, replace

AMOUNTS = struct(id=TEXT, name=TEXT, amount=INT)
MIN_AMOUNT = 1500

# Spark infers an all-null field as a string; this format drops such fields from the inferred schema.
_JSON_DROP_NULL_FIELDS = FileFormat(
    "json", {**JSON_LINES.options, "dropFieldIfAllNull": "true"}
)


class LoadResult(NamedTuple):
    """The full table after a load and the number of rows the load added."""

    table: DataFrame
    loaded_rows: int


def load_clamped_csv(
    path: str,
    store: Store,
    table: str,
    document_store: Store,
    schema: StructType = AMOUNTS,
    column: str = "amount",
    min_value: float = MIN_AMOUNT,
    step: Step | None = None,
) -> DataFrame:
    """Append a CSV file to `table`, clamping `column` to at least `min_value`, and return the updated table.

    The same rows are appended as columnar JSON to `document_store`, which stores text lines.
    """
    df = read_delimited(store.spark, [path], schema, COMMA_DELIMITED)
    df = df.withColumn(column, clamp_minimum(col(column), min_value))
    writes = {store: df, document_store: to_columnar_documents(df, schema.names)}
    run_concurrently(
        store.spark,
        lambda target: target.commit(append(table, writes[target]), step=step),
        writes,
    )
    return store.read(table)


def load_json_inferred(path: str, store: Store, table: str) -> LoadResult:
    """Append JSON Lines to `table`, creating it if needed with a schema inferred from all records.

    Integers are inferred as longs. Strings stay strings, even if they look like dates or numbers. Later files can
    evolve the schema: new fields are null in existing rows, and an integer field is widened to double when it receives
    fractional values. A load that would alter any value is rejected.
    """
    spark = store.spark
    table_exists = table in store.tables()
    incoming_df = JSON_LINES.read(spark, [path])
    if not table_exists and not incoming_df.columns:
        return LoadResult(incoming_df, 0)
    if not table_exists:
        store.commit(append(table, incoming_df))
        return LoadResult(store.read(table), store.read_last_written(table).count())

    existing_df = store.read(table)
    if any(
        dict(existing_df.dtypes).get(name, dtype) != dtype
        for name, dtype in incoming_df.dtypes
    ):
        non_null_schema = _JSON_DROP_NULL_FIELDS.read(spark, [path]).schema
        new_null_fields = [
            f
            for f in incoming_df.schema
            if f.name not in {*non_null_schema.names, *existing_df.columns}
        ]
        incoming_df = JSON_LINES.read(
            spark, [path], StructType([*non_null_schema, *new_null_fields])
        )
    schema = _common_type(existing_df.schema, incoming_df.schema, table)
    changes = [append(table, _widen_to_schema(incoming_df, schema), schema)]
    if any(
        field.dataType != schema[field.name].dataType for field in existing_df.schema
    ):
        changes.insert(0, replace(table, _widen_to_schema(existing_df, schema), schema))
    store.commit(*changes)
    return LoadResult(store.read(table), store.read_last_written(table).count())


def _common_type(existing: DataType, incoming: DataType, name: str) -> DataType:
    if existing == incoming:
        return existing
    if {existing, incoming} == {LONG, DOUBLE}:
        return DOUBLE
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_common_type(existing.elementType, incoming.elementType, name))
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        raise ValueError(
            f"{name} holds {existing.simpleString()} and cannot take {incoming.simpleString()}"
        )
    types = {field.name: field.dataType for field in existing}
    for field in incoming:
        types[field.name] = _common_type(
            types.get(field.name, field.dataType),
            field.dataType,
            f"{name}.{field.name}",
        )
    return StructType([StructField(*field) for field in types.items()])


def _widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to the wider types in `schema`. The job fails if a double cannot represent an integer exactly."""
    types = {field.name: schema[field.name].dataType for field in df.schema}
    return df.select(
        [
            _cast_lossless(df[f"`{f.name}`"], f.dataType, types[f.name]).alias(f.name)
            for f in df.schema
        ]
    )


def _cast_lossless(value: Column, from_type: DataType, to_type: DataType) -> Column:
    if from_type == to_type:
        return value
    if isinstance(from_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_lossless(
                element, from_type.elementType, to_type.elementType
            ),
        )
    if isinstance(from_type, StructType):
        widened = {
            f.name: _cast_lossless(value[f.name], f.dataType, to_type[f.name].dataType)
            for f in from_type
        }
        fields = (
            widened.get(field.name, lit(None).cast(field.dataType)).alias(field.name)
            for field in to_type
        )
        return when(value.isNotNull(), F.struct(*fields))
    cast_error = raise_error(concat(lit("A double cannot hold "), value.cast("string")))
    return when(
        value.cast(to_type).try_cast(from_type).eqNullSafe(value), value.cast(to_type)
    ).otherwise(cast_error)
