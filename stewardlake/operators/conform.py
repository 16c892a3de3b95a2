"""Enforce a schema with database-style type checks, keeping invalid rows along with a reject reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    VarcharType,
)

from stewardlake.schemas import TEXT


def storage_schema(schema: StructType) -> StructType:
    """Return the on-disk schema. `varchar(n)` becomes string, as `conform_to_schema` has already validated lengths."""
    return StructType(
        [StructField(field.name, _storage_type(field.dataType)) for field in schema]
    )


def type_violation(col_name: str, data_type: DataType) -> Column:
    """Return 'too_long' or 'overflow' if the column's value exceeds the limits of `data_type`, otherwise null."""
    return expr(_type_violation_sql(col_name, data_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, rounding numbers half away from zero.

    Adds two columns that are null for valid rows. For invalid rows, `reject_reason` lists each failing column and
    `rejected_row` holds the original values as JSON. Values are never truncated.
    """
    checks = ", ".join(
        f"'{field.name}: ' || {_type_violation_sql(field.name, field.dataType)}"
        for field in schema
    )
    columns = ", ".join(f"`{name}`" for name in schema.names)
    return df.withColumn("_faults", expr(f"concat_ws('; ', {checks})")).selectExpr(
        *(
            f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in storage_schema(schema)
        ),
        "if(_faults = '', NULL, _faults) AS reject_reason",
        f"if(_faults = '', NULL, to_json(struct({columns}))) AS rejected_row",
    )


def get_valid_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a `conform_to_schema` result, without the reject columns."""
    return conformed_df.filter("reject_reason IS NULL").drop(
        "reject_reason", "rejected_row"
    )


def _storage_type(data_type: DataType) -> DataType:
    return TEXT if isinstance(data_type, VarcharType) else data_type


def _type_violation_sql(col_name: str, data_type: DataType) -> str:
    if isinstance(data_type, VarcharType):
        # Check the byte length first: it is O(1) and avoids counting code points for nearly every value.
        limit = data_type.length
        return f"if(octet_length(`{col_name}`) > {limit} AND length(`{col_name}`) > {limit}, 'too_long', NULL)"
    if isinstance(data_type, DecimalType):
        # The smallest magnitude that overflows after rounding, such as 999.995 for decimal(5,2).
        limit = (
            f"{'9' * (data_type.precision - data_type.scale)}.{'9' * data_type.scale}5"
        )
        return (
            f"if(`{col_name}` >= {limit} OR `{col_name}` <= -{limit}, 'overflow', NULL)"
        )
    return "CAST(NULL AS string)"
