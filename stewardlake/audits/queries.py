"""Audit queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardlake.audits import checks, deliveries
from stewardlake.sources.landing import Landing
from stewardlake.sources.tables import Tables


def warehouse_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find source values that exceed the length or numeric range of their warehouse column."""
    return checks.find_type_violations(Tables(spark, folder))


def audit_landing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Check the foreign keys from treatments to countries for nulls, orphans and join fan-out."""
    return checks.audit_foreign_keys(Tables(spark, folder))


def audit_unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find drug, diagnosis and indication codes missing from their code lists, with suggested corrections."""
    tables = Tables(spark, folder)
    return checks.find_unknown_codes(tables["treatments"], tables["code_lists"])


def audit_sub_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find institutions whose sub-region differs between the flat documents and the star schema."""
    return checks.find_sub_region_conflicts(Landing.from_tables(Tables(spark, folder)))


def profile_landing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the treatments, outpatients and unit_registrations tables."""
    tables = Tables(spark, folder)
    return checks.profile_columns(
        {
            name: tables[name]
            for name in ("treatments", "outpatients", "unit_registrations")
        }
    )


def export_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days from survey to first export for each institution's treatments."""
    return deliveries.compute_export_delays(Landing.from_tables(Tables(spark, folder)))


def disclosure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count each institution's patients who could be re-identified from the documents shared with partners."""
    return deliveries.assess_disclosure_risk(Landing.from_tables(Tables(spark, folder)))
