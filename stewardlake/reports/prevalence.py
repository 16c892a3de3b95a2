"""Antimicrobial prescribing prevalence among surveyed patients, by location, period and symptom.

These reports count each patient and each current treatment once. They aggregate before every join from treatment to
institution, so a very large unit or hospital is a single row when joined and cannot cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    grouping,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from stewardlake.functions.cleaning import parse_symptom_codes
from stewardlake.operators.ordering import rank_rows
from stewardlake.sources.landing import Landing
from stewardlake.warehouse.changes import current_treatments
from stewardlake.warehouse.settings import enrich_patients_with_setting

_COUNT_COLUMNS = ("patients", "treated", "treatments")


def patient_research_table(landing: Landing) -> DataFrame:
    """Return one row per patient with their care setting and a treatment summary, for statistical analysis."""
    drugs = sort_array(collect_set("atc5_code"))
    summaries = (
        current_treatments(landing.treatments)
        .groupBy(col("outpatient_id").alias("id"))
        .agg(
            count("*").alias("treatment_count"),
            when(size(drugs) > 0, array_join(drugs, ",")).alias("drug_codes"),
            F.max("therapy_intended_duration").alias("longest_duration"),
        )
    )
    patients = landing.patients.dropDuplicates(["id"]).join(summaries, "id", "left")
    return enrich_patients_with_setting(patients, landing).selectExpr(
        "id AS patient_id",
        "age_group",
        "gender",
        "weight",
        "medical_specialty_type",
        "id_inquiry",
        "institution_id",
        "country_code",
        "coalesce(treatment_count, 0) AS treatment_count",
        "drug_codes",
        "longest_duration",
    )


def counts_per_period(landing: Landing) -> DataFrame:
    """Count patients, treated patients and treatments per known institution_id and id_inquiry, adding country_code."""
    units = landing.units.selectExpr(
        "id AS unit_registration_id", "survey_id"
    ).dropDuplicates(["unit_registration_id"])
    surveys = landing.surveys.selectExpr(
        "id AS survey_id", "id_inquiry", "id_institution AS institution_id"
    )
    per_unit = (
        _patients_with_treatment_count(landing)
        .groupBy("unit_registration_id")
        .agg(
            count("*").alias("patients"),
            count("treatments").alias("treated"),
            coalesce(F.sum("treatments"), lit(0)).alias("treatments"),
        )
    )
    per_survey = (
        per_unit.join(units, "unit_registration_id")
        .groupBy("survey_id")
        .agg(*_sum_counts())
    )
    per_period = (
        per_survey.join(surveys, "survey_id")
        .groupBy("institution_id", "id_inquiry")
        .agg(*_sum_counts())
    )
    return per_period.join(
        landing.institutions.select("institution_id", "country_code"), "institution_id"
    )


def prescribing_prevalence(landing: Landing) -> DataFrame:
    """Compute the share of patients treated per survey period at the country, sub-region and world levels."""
    countries = landing.countries.selectExpr("iso AS country_iso", "sub_region_code")
    counts = counts_per_period(landing).withColumnRenamed("country_code", "country_iso")
    group_cols = ["id_inquiry", "sub_region_code", "country_iso"]
    level = (
        when(grouping("sub_region_code") == 1, "world")
        .when(grouping("country_iso") == 1, "sub_region")
        .otherwise("country")
    )
    return (
        counts.join(countries, "country_iso")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(level.alias("level"), *_sum_counts())
        .selectExpr(
            "id_inquiry",
            "level",
            *group_cols[1:],
            *_COUNT_COLUMNS,
            "treated / patients AS prevalence",
        )
    )


def prevalence_trend(landing: Landing) -> DataFrame:
    """Return each institution's prevalence per period, with its previous prevalence and its rank within its country."""
    periods = counts_per_period(landing).selectExpr(
        "institution_id",
        "id_inquiry",
        "country_code",
        "patients",
        "treated / patients AS prevalence",
    )
    # An institution has one row per period (three per year), so window partitions stay small.
    window = Window.partitionBy("institution_id").orderBy("id_inquiry")
    lagged = periods.select(
        "*",
        lag("id_inquiry").over(window).alias("previous_inquiry"),
        lag("prevalence").over(window).alias("previous_prevalence"),
    )
    # Institutions can be heavily skewed toward one country, so rank them in blocks.
    ranked = rank_rows(
        lagged,
        ["id_inquiry", "country_code"],
        -col("prevalence"),
        "institution_id",
        "country_rank",
    )
    return ranked.withColumn(
        "country_rank", expr("if(country_code IS NULL, NULL, int(country_rank))")
    )


def symptom_prescribing_rates(landing: Landing) -> DataFrame:
    """Compute the share of patients prescribed an antimicrobial per symptom and age group."""
    return (
        _patients_with_treatment_count(landing)
        .select(
            explode(parse_symptom_codes(col("symptom_codes"))).alias("symptom"),
            "age_group",
            "treatments",
        )
        .groupBy("symptom", "age_group")
        .agg(count("*").alias("patients"), count("treatments").alias("treated"))
        .selectExpr("*", "treated / patients AS rate")
    )


def _patients_with_treatment_count(landing: Landing) -> DataFrame:
    """Return deduplicated patients with a `treatments` count, which is null for untreated patients."""
    counts = (
        current_treatments(landing.treatments)
        .groupBy(col("outpatient_id").alias("id"))
        .count()
    )
    return landing.patients.dropDuplicates(["id"]).join(
        counts.withColumnRenamed("count", "treatments"), "id", "left"
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
