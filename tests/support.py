"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardlake.schemas import TABLES
from stewardlake.sources.filesystem import Folder

Record = dict[str, Any]


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns; `schema` may be DDL or a table name."""
    if isinstance(schema, str):
        schema = TABLES[schema] if schema in TABLES else StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, table_name: str, rows: Iterable[Record]) -> None:
    """Write records to a Parquet file using the schema of the input table `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in TABLES:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_records(folder: str, table_name: str) -> list[Record]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        (tuple(record.values()) for record in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def run_duckdb_query(folder: str, query: str) -> list[Record]:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, in any order, within float tolerance."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        count
        for _, count in collect_sorted_tuples(
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(row_counts) / sum(row_counts)


@dataclass
class IOMetrics:
    """Shuffle write and output metrics aggregated across Spark jobs."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0


@contextmanager
def measured_traffic(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O metrics for the stages run inside the block. The metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = IOMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_bytes += stage.outputBytes()


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_commit(should_stop: Callable[[str], bool]) -> Iterator[None]:
    """Simulate a crash after data is written but before a path matching `should_stop` is committed."""
    original_publish = Folder.publish

    def publish_or_raise(folder: Folder, draft: str, name: str) -> None:
        if should_stop(folder.child(name)):
            raise Stopped(folder.child(name))
        original_publish(folder, draft, name)

    with mock.patch.object(Folder, "publish", publish_or_raise):
        yield


def _sort_key(value: Any) -> tuple:
    if isinstance(value, Mapping):
        value = [value[key] for key in sorted(value)]
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value * math.e:.6g}"))
    return (0,) if value is None else (1, value)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, Mapping) and isinstance(wanted, Mapping):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
