"""Publish the six daily reports as CSV, in one folder per run date."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stewardlake.reports import daily
from stewardlake.session import run_concurrently
from stewardlake.sources.filesystem import Folder, generate_staging_name
from stewardlake.sources.formats import COMMA_DELIMITED
from stewardlake.sources.store import Step, Store, replace
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import FACT

# Report name -> (source warehouse table, report function). A report's first column is its key.
REPORTS = {
    "drug_class_frequency": (FACT, daily.drug_class_frequency),
    "prescription_type_frequency": (FACT, daily.prescription_type_frequency),
    "gender_frequency": ("dim_patient", daily.gender_frequency),
    "duration_box_stats": (FACT, daily.duration_box_stats),
    "weight_histogram": (FACT, daily.weight_histogram),
    "describe_measures": (FACT, daily.describe_measures),
}


class DailyReports:
    """Manage the current version of one run date's reports at FOLDER/YYYYMMDD/REPORT. Other dates are unaffected."""

    def __init__(self, spark: SparkSession, folder: str, run_date: date) -> None:
        self.spark = spark
        self.folder = folder
        self.day = f"{run_date:%Y%m%d}"
        self.store = Store(spark, f"{folder}/_editions/{self.day}", COMMA_DELIMITED)

    def publish(self, warehouse: Warehouse, step: Step | None = None) -> None:
        """Compute the reports from the warehouse and publish them as a set, replacing any existing for this date."""
        if not self.store.has_done(step):
            tables = {
                table: warehouse.read_for_analysis(table)
                for table in {table for table, _ in REPORTS.values()}
            }
            reports = run_concurrently(
                self.spark, lambda spec: spec[1](tables[spec[0]]), REPORTS.values()
            )
            self.store.commit(*map(replace, REPORTS, reports), step=step)
        self.deliver(self.folder)

    def deliver(self, target_folder: str) -> str:
        """Copy the latest version to TARGET/YYYYMMDD/REPORT, replacing any older one. Skip if already delivered."""
        target = Folder(self.spark, target_folder)
        staging_dir = generate_staging_name()
        sources = {name: self.store.paths(name)[0] for name in REPORTS}
        # The stored folder's random name serves as the version ID.
        last_report, version_id = max(sources.values()).split("/")[-2:]
        marker = f"{last_report}/_edition-{version_id}"
        if not target.has(f"{self.day}/{marker}"):
            run_concurrently(
                self.spark,
                lambda name: target.copy_in(sources[name], f"{staging_dir}/{name}"),
                REPORTS,
            )
            target.publish_text(f"{staging_dir}/{marker}", "")
            target.supersede(staging_dir, self.day)
        return target.child(self.day)

    def read(self, report: str) -> DataFrame:
        """Read a published report from the run date's folder."""
        return COMMA_DELIMITED.read(
            self.spark,
            [f"{self.folder}/{self.day}/{report}"],
            self.store.read(report).schema,
        )

    def figures(self) -> DataFrame:
        """Read all published metrics in long format: (run_date, report, item, field, value)."""

        def unpivot_report(name: str) -> DataFrame:
            df = self.read(name)
            key, *fields = df.columns
            stack_args = ", ".join(f"'{field}', double({field})" for field in fields)
            # Keys are never null, but the CSV reader parses empty strings as null.
            return df.selectExpr(
                f"'{self.day}' AS run_date",
                f"'{name}' AS report",
                f"coalesce(string({key}), '') AS item",
                f"stack({len(fields)}, {stack_args}) AS (field, value)",
            )

        return reduce(DataFrame.union, map(unpivot_report, REPORTS))
