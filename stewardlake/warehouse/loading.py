"""Warehouse storage: atomic loads and table reads."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from stewardlake.operators.conform import conform_to_schema, storage_schema
from stewardlake.session import run_concurrently
from stewardlake.sources.filesystem import Folder
from stewardlake.sources.jdbc import Database
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import (
    Change,
    Step,
    Store,
    append,
    delete,
    replace,
    count_table_rows,
)
from stewardlake.warehouse.schema import (
    DIMENSIONS,
    FACT,
    QUARANTINE,
    QUARANTINE_SCHEMA,
    STAR,
)
from stewardlake.warehouse.star import build_star_rows

log = logging.getLogger(__name__)


class SchemaViolationError(ValueError):
    """Raised when a row fails schema validation during a strict load."""


class Warehouse:
    """The seven star schema tables under one path, plus a quarantine table for rows that fail schema validation."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.store = Store(spark, path)

    def create_tables(self, recreate: bool = False) -> None:
        """Create missing tables with their declared schemas. If `recreate` is set, drop and recreate all tables."""
        schemas = {name: storage_schema(schema) for name, schema in STAR.items()}
        self.store.create({**schemas, QUARANTINE: QUARANTINE_SCHEMA}, recreate)

    def refresh(
        self,
        landing: Landing,
        code_lists: DataFrame,
        strict: bool = False,
        step: Step | None = None,
    ) -> None:
        """Run a full refresh of the star schema from the landing datasets."""
        if not self.store.has_done(step):
            self.load(build_star_rows(landing, code_lists), strict, step)

    def load(
        self,
        tables: Mapping[str, DataFrame],
        strict: bool = False,
        step: Step | None = None,
    ) -> None:
        """Overwrite the given tables in one atomic commit, staging the dimensions first.

        Invalid rows replace those tables' existing quarantine records. If `strict` is set, they fail the load instead.
        """
        unknown_tables = sorted(tables.keys() - STAR.keys())
        if unknown_tables:
            raise KeyError(f"The star has no tables {unknown_tables}")
        self.create_tables()
        changes = self._clear_quarantine(list(tables))
        for table_group in (DIMENSIONS, [FACT]):
            names = [name for name in table_group if name in tables]
            for staged in run_concurrently(
                self.spark, lambda name: self._stage(name, tables[name], strict), names
            ):
                changes += staged
        self.store.commit(*changes, step=step)

    def read(self, table: str) -> DataFrame:
        """Read a star schema table or the quarantine table with its declared types."""
        return self.store.read(table)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all seven star schema tables, keyed by table name."""
        return {name: self.read(name) for name in STAR}

    def read_for_analysis(self, table: str) -> DataFrame:
        """Read a table with its decimal columns cast to float or int for statistical analysis."""
        return self.for_analysis(self.read(table))

    @staticmethod
    def for_analysis(df: DataFrame) -> DataFrame:
        """Cast decimal columns to float, or to int if their scale is zero."""
        decimals = [
            field for field in df.schema if isinstance(field.dataType, DecimalType)
        ]
        return df.withColumns(
            {
                field.name: col(field.name).cast(
                    "float" if field.dataType.scale else "int"
                )
                for field in decimals
            }
        )

    def load_report(self) -> DataFrame:
        """Return (table_name, loaded_rows, rejected_rows) for all seven tables, counted from the stored data."""
        loaded_counts = count_table_rows(self.store, list(STAR)).toDF(
            "table_name", "loaded_rows"
        )
        rejected_counts = (
            self.read(QUARANTINE)
            .groupBy("table_name")
            .agg(count("*").alias("rejected_rows"))
        )
        return loaded_counts.join(rejected_counts, "table_name", "left").fillna(
            {"rejected_rows": 0}
        )

    def copy_to(self, database: Database) -> None:
        """Copy all seven tables to a relational database, dimensions first, replacing any existing rows."""
        for name, df in self.read_all().items():
            database.replace_rows(name, df)

    def _clear_quarantine(self, tables: list[str]) -> list[Change]:
        if len(tables) == len(STAR) or not self.store.paths(QUARANTINE):
            return [replace(QUARANTINE, None)]
        return [
            delete(
                QUARANTINE,
                self.spark.createDataFrame(
                    [(name,) for name in tables], "table_name string"
                ),
            )
        ]

    def _stage(self, name: str, df: DataFrame, strict: bool) -> list[Change]:
        """Stage a table's valid and invalid rows in separate partitions in a single pass."""
        is_valid = col("reject_reason").isNull()
        validated_df = conform_to_schema(df, STAR[name]).withColumns(
            {"table_name": lit(name), "fits": is_valid}
        )
        staging_dir = Folder(
            self.spark, self.store.stage(name, validated_df, partition_by=["fits"])
        )
        changes = [
            replace(
                name,
                (
                    staging_dir.child("fits=true")
                    if staging_dir.has("fits=true")
                    else None
                ),
            )
        ]
        if staging_dir.has("fits=false"):
            if strict:
                rejected_row = self.spark.read.parquet(
                    staging_dir.child("fits=false")
                ).first()
                raise SchemaViolationError(
                    f"{name} refuses a row: {rejected_row.reject_reason}"
                )
            log.info("Some rows do not fit %s and go to the quarantine", name)
            changes.append(append(QUARANTINE, staging_dir.child("fits=false")))
        return changes
