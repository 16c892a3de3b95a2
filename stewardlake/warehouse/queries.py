"""Warehouse jobs over a folder of Parquet tables. Any output is written to a new subfolder of the shared folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from stewardlake.functions.cleaning import is_missing, parse_survey_date
from stewardlake.operators.conform import get_valid_rows, conform_to_schema
from stewardlake.session import materialize, scratch_folder
from stewardlake.sources.columnar_json import (
    BLOCK_ROWS,
    explode_columnar_documents,
    to_columnar_documents,
)
from stewardlake.sources.formats import JSON_LINES, TEXT_LINES
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables
from stewardlake.warehouse import cube, star
from stewardlake.warehouse.adhoc import GEOGRAPHIC_SLICE, run_sql
from stewardlake.warehouse.changes import write_change_feed
from stewardlake.warehouse.documents import treatment_documents
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import FACT, QUARANTINE, STAR


def parse_survey_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each unit's survey date to a timestamp and add a date_status of 'ok', 'missing' or 'invalid'."""
    dates_df = (
        Tables(spark, folder)["unit_registrations"]
        .selectExpr("id", "survey_date AS raw_date")
        .distinct()
    )
    raw = col("raw_date")
    status = (
        when(col("survey_date").isNotNull(), "ok")
        .when(is_missing(raw), "missing")
        .otherwise("invalid")
    )
    return dates_df.withColumn("survey_date", parse_survey_date(raw)).withColumn(
        "date_status", status
    )


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Load the patient dimension, quarantining invalid rows."""
    return _load_and_read_back(
        "dim_patient", star.dim_patient(_read_landing_tables(spark, folder))
    )


def dim_geographic(spark: SparkSession, folder: str) -> DataFrame:
    """Load the geographic dimension, quarantining invalid rows."""
    return _load_and_read_back(
        "dim_geographic", star.dim_geographic(_read_landing_tables(spark, folder))
    )


def dim_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Build the survey dimension, with a year and period for each survey."""
    return get_valid_rows(
        conform_to_schema(
            star.dim_survey(_read_landing_tables(spark, folder)), STAR["dim_survey"]
        )
    )


def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    """Load the department dimension, quarantining invalid rows."""
    return _load_and_read_back(
        "dim_department", star.dim_department(_read_landing_tables(spark, folder))
    )


def resolve_patient_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the survey and geographic dimension keys for every patient, including untreated patients."""
    return star.build_patient_keys(_read_landing_tables(spark, folder))


def fact_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the treatment fact table, quarantining invalid rows."""
    return _load_and_read_back(
        FACT,
        star.fact_treatments(
            _read_landing_tables(spark, folder), Tables(spark, folder)["code_lists"]
        ),
    )


def scan_warehouse_table(
    spark: SparkSession, folder: str, table: str = FACT
) -> DataFrame:
    """Load one star schema table and read it back with decimals cast to float or int for statistical analysis."""
    source_dfs = star.build_star_rows(
        _read_landing_tables(spark, folder), Tables(spark, folder)["code_lists"]
    )
    return _create_warehouse_with_table(table, source_dfs[table]).read_for_analysis(
        table
    )


def warehouse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full star schema and count quarantined rows by table and reason, to show what to fix at the source."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.refresh(
        _read_landing_tables(spark, folder), Tables(spark, folder)["code_lists"]
    )
    return (
        warehouse.read(QUARANTINE)
        .groupBy("table_name", "reject_reason")
        .agg(count("*").alias("row_count"))
    )


def flat_treatment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 31-field treatment documents as a DataFrame, for use without a document collection."""
    return treatment_documents(_read_landing_tables(spark, folder))


def run_warehouse_sql(
    spark: SparkSession,
    folder: str,
    statement: str = GEOGRAPHIC_SLICE,
    parameters: dict | None = None,
) -> DataFrame:
    """Run SQL on a star schema built on the fly. Defaults to the geographic slice, with courses over 7 days as long."""
    return run_sql(
        spark,
        _build_star(spark, folder),
        statement,
        {"long_days": 7} if parameters is None else parameters,
    )


def treatment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate treatments and therapy days at every level of place, time and drug, for roll-up and drill-down."""
    return cube.build_treatment_cube(_build_star(spark, folder))


def replica_change_feed(
    spark: SparkSession, folder: str, cut_off: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Write treatments inserted or updated since `cut_off` as JSON Lines and return the change records."""
    feed_store = Store(spark, scratch_folder(spark, "change-feed"), JSON_LINES)
    changes_df = write_change_feed(
        Tables(spark, folder)["treatments"], cut_off, feed_store
    )
    return changes_df.select("id", "change_type", "changed_columns", "exported_at")


def export_columnar_json(
    spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Write the distinct unit registrations as columnar JSON documents and read them back as one row per cell."""
    docs_df = to_columnar_documents(
        Tables(spark, folder)["unit_registrations"].distinct(), ["id"], block_rows
    )
    output_path = scratch_folder(spark, "columnar-json")
    TEXT_LINES.write(docs_df, output_path)
    return explode_columnar_documents(
        TEXT_LINES.read(spark, [output_path], docs_df.schema), block_rows
    )


def _read_landing_tables(spark: SparkSession, folder: str) -> Landing:
    return Landing.from_tables(Tables(spark, folder))


def _build_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build the valid rows of each table. Only dim_geographic is materialized, so that its actual size is known."""
    source_dfs = star.build_star_rows(
        _read_landing_tables(spark, folder), Tables(spark, folder)["code_lists"]
    )
    tables = {
        name: get_valid_rows(conform_to_schema(source_dfs[name], schema))
        for name, schema in STAR.items()
    }
    return tables | {"dim_geographic": materialize(tables["dim_geographic"])}


def _create_warehouse_with_table(table: str, df: DataFrame) -> Warehouse:
    warehouse = Warehouse(df.sparkSession, scratch_folder(df.sparkSession, "warehouse"))
    warehouse.load({table: df})
    return warehouse


def _load_and_read_back(table: str, df: DataFrame) -> DataFrame:
    return _create_warehouse_with_table(table, df).read(table)
