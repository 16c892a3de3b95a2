"""Cohort extraction queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardlake.cohort.extraction import (
    cohort_institutions,
    cohort_surveys,
    cohort_units,
)
from stewardlake.sources.tables import Tables


def extract_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surveys that form the cohort."""
    return cohort_surveys(Tables(spark, folder)["surveys"])


def extract_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's pseudonymized institutions with their country, sub-region and subtype."""
    tables = Tables(spark, folder)
    cohort = cohort_surveys(tables["surveys"])
    return cohort_institutions(
        tables["institutions"], cohort, tables["countries"], tables["code_lists"]
    )


def extract_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unit registrations for the cohort's surveys."""
    tables = Tables(spark, folder)
    return cohort_units(tables["unit_registrations"], cohort_surveys(tables["surveys"]))
