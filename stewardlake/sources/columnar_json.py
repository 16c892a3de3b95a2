"""Column-oriented JSON: documents in the {column: {row index: value}} format used by DataFrame libraries.

Each block of rows gets its own document, because a whole-table document would have to be built in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
)

from stewardlake.operators.ordering import number_rows

BLOCK_ROWS = 1000


def to_columnar_documents(
    df: DataFrame, order_by: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Serialize `df` to one JSON `document` per `block_rows` rows, indexed from 0 by `order_by`. Nulls are included."""
    blocks = (
        number_rows(df, order_by, "_index", start=0)
        .groupBy(expr(f"_index DIV {block_rows:d}"))
        .agg(sort_array(collect_list(struct("_index", *df.columns))).alias("block"))
    )
    block = col("block")
    columns = (
        map_from_arrays(block["_index"], block[name]).alias(name) for name in df.columns
    )
    return blocks.select(
        to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("document")
    )


def explode_columnar_documents(
    documents: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Explode columnar JSON documents into (block, column_name, row_index, value) rows, with values as strings."""
    return (
        documents.selectExpr(
            "explode(from_json(document, 'map<string, map<string, string>>')) AS (column_name, cells)"
        )
        .selectExpr("column_name", "explode(cells) AS (cell, value)")
        .selectExpr(
            f"bigint(cell) DIV {block_rows:d} AS block",
            "column_name",
            "bigint(cell) AS row_index",
            "value",
        )
    )
