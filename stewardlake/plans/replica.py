"""Replicate the warehouse as JSON Lines with plain integer types, for loading into cloud warehouses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    inline,
    lit,
    row_number,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from stewardlake.functions.cleaning import coerce_integer
from stewardlake.operators.conform import storage_schema
from stewardlake.schemas import LONG
from stewardlake.sources.formats import GZIPPED_JSON_LINES, FileFormat
from stewardlake.sources.store import Step, Store, append, replace
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import FACT, STAR

# String columns that must contain integers.
DIGIT_COLUMNS = {FACT: ("geographic_id", "survey_id")}

PREVIEW_ROWS = 5


def replica_schema(table: str) -> StructType:
    """Return a warehouse table's schema with zero-scale decimals converted to longs."""

    def convert_field(field: StructField) -> StructField:
        is_integral = (
            isinstance(field.dataType, DecimalType) and field.dataType.scale == 0
        )
        return StructField(field.name, LONG) if is_integral else field

    return StructType([convert_field(field) for field in storage_schema(STAR[table])])


def replica_tables(
    warehouse: Warehouse, max_rows: int | None = None
) -> dict[str, DataFrame]:
    """Return the warehouse tables cast to the replica schemas, for a `Replica` or any connector's writer.

    Set `max_rows` to build a preview for external partners: the first rows of each table, ordered by its first column.
    Tables are limited independently, so a preview does not guarantee referential integrity.
    """

    def convert_table(table: str, df: DataFrame) -> DataFrame:
        if max_rows is not None:
            df = df.orderBy(asc_nulls_last(df.columns[0])).limit(max_rows)
        integer_cols = {
            name: coerce_integer(col(name)) for name in DIGIT_COLUMNS.get(table, ())
        }
        return df.withColumns(integer_cols).to(replica_schema(table))

    return {
        table: convert_table(table, df) for table, df in warehouse.read_all().items()
    }


class Replica:
    """The seven replica tables under one folder, gzipped by default because every line repeats the column names."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = GZIPPED_JSON_LINES,
    ) -> None:
        self.store = Store(spark, path, file_format)

    def create_tables(self, recreate: bool = False) -> None:
        """Create any missing tables with the replica schemas. With `recreate`, drop and recreate all of them."""
        self.store.create({name: replica_schema(name) for name in STAR}, recreate)

    def copy_from(
        self,
        warehouse: Warehouse,
        max_rows: int | None = None,
        replace_all: bool = False,
        step: Step | None = None,
    ) -> None:
        """Append the seven `replica_tables` in a single commit, or overwrite the replica if `replace_all` is set."""
        self.create_tables()
        write_op = replace if replace_all else append
        self.store.commit(
            *starmap(write_op, replica_tables(warehouse, max_rows).items()), step=step
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all seven tables, keyed by name."""
        return {name: self.store.read(name) for name in STAR}


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and value total per table and column, to reconcile a copy with its source.

    The total is the sum for numeric columns, the true count for booleans, and the length in code points for strings.
    """

    def compute_table_totals(table: str, df: DataFrame) -> DataFrame:
        totals = df.agg(array(*map(_column_totals, df.schema)).alias("columns"))
        return totals.select(lit(table).alias("table_name"), inline("columns"))

    return reduce(DataFrame.union, starmap(compute_table_totals, tables.items()))


def preview_keys(preview: Replica) -> DataFrame:
    """Return (table_name, row_position, row_key) for each row of a small replica copied with `max_rows`."""

    def select_keys(name: str, df: DataFrame) -> DataFrame:
        key = df.schema[0]
        numeric_key = (
            "bigint(NULL)" if isinstance(key.dataType, StringType) else key.name
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{numeric_key} AS number",
            f"string({key.name}) AS row_key",
        )

    keys_df = reduce(DataFrame.union, starmap(select_keys, preview.read_all().items()))
    window = Window.partitionBy("table_name").orderBy(
        asc_nulls_last("number"), asc_nulls_last("row_key")
    )
    return keys_df.select(
        "table_name", row_number().over(window).alias("row_position"), "row_key"
    )


def _column_totals(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        value_expr = f"length({field.name})"
    elif isinstance(field.dataType, BooleanType):
        value_expr = f"int({field.name})"
    else:
        value_expr = f"CAST({field.name} AS decimal(28,2))"
    return expr(f"""
        struct('{field.name}' AS column_name,
               count(*) AS row_count,
               count_if({field.name} IS NULL) AS null_count,
               CAST(coalesce(sum({value_expr}), 0) AS decimal(38,2)) AS value_total)
    """)
