"""Extract the cohort's rows from each operational table, using the landing dataset schemas.

Cohort filters always use a semi join, so duplicate parent rows never duplicate child rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
    transform,
)

from stewardlake.functions.cleaning import pseudonymize
from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.sources.landing import DATASETS, Landing, read_landing, write_landing
from stewardlake.sources.skew import SkewProfile
from stewardlake.sources.store import count_rows
from stewardlake.sources.tables import get_code_list, subregions

# The inquiry periods that make up the cohort.
COHORT_INQUIRIES = (30, 31, 32, 33, 34, 35, 36, 37)

# Code list name -> (id column in the operational treatments table, code column in the landing dataset).
CODED_COLUMNS = {
    "antimicrobial": ("antimicrobial_id", "atc5_code"),
    "diagnosis": ("diagnosis_id", "diagnosis_code"),
    "indication": ("indication_id", "indication_code"),
}


@dataclass(frozen=True)
class OperationalTables:
    """Source system tables. `symptoms` has (outpatient_id, code); `treatments` has the `CODED_COLUMNS` id columns."""

    surveys: DataFrame
    institutions: DataFrame
    units: DataFrame
    patients: DataFrame
    symptoms: DataFrame
    treatments: DataFrame
    countries: DataFrame
    code_lists: DataFrame

    @cached_property
    def skew(self) -> SkewProfile:
        """The skew profile (hot keys) of the foreign keys between these tables."""
        return SkewProfile(self.treatments, self.patients, self.units, self.surveys)


def cohort_surveys(
    surveys: DataFrame, inquiries: Iterable[int] = COHORT_INQUIRIES
) -> DataFrame:
    """Return surveys in the given periods that include outpatients. This is the cohort's single source of truth."""
    in_cohort = col("id_inquiry").isin(list(inquiries)) & (
        col("outpatients_included") == 1
    )
    return surveys.filter(in_cohort).select("id", "id_inquiry", "id_institution")


def cohort_institutions(
    institutions: DataFrame,
    cohort: DataFrame,
    countries: DataFrame,
    code_lists: DataFrame,
) -> DataFrame:
    """Return institutions with a cohort survey, a known country and a known subtype, with names pseudonymized.

    The country's sub-region overrides the one on the institution record.
    """
    subtypes = get_code_list(code_lists, "subtype").selectExpr(
        "code AS institution_subtype_code"
    )
    regions = countries.selectExpr("iso AS country_code", "sub_region_code")
    return (
        institutions.drop("sub_region_code")
        .join(broadcast_if_small(regions), "country_code")
        .join(broadcast_if_small(subtypes), "institution_subtype_code", "left_semi")
        .join(
            cohort.selectExpr("id_institution AS institution_id").distinct(),
            "institution_id",
            "left_semi",
        )
        .withColumn("institution_name", pseudonymize(col("institution_name")))
        .select(DATASETS["institutions"].schema.names)
    )


def cohort_units(units: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the distinct unit registrations for the cohort's surveys."""
    matched_units = salted_join(
        units,
        cohort.selectExpr("id AS survey_id"),
        "survey_id",
        "left_semi",
        row_id="id",
    )
    return matched_units.select(units.columns).distinct()


def extract_patients(source: OperationalTables, cohort: DataFrame) -> DataFrame:
    """Return cohort patients who have symptoms, with sorted, comma-separated symptom codes (duplicates kept)."""
    # Pre-aggregate by code so that each patient's collect_list is bounded by the number of distinct codes.
    symptom_counts = (
        source.symptoms.dropna(subset="code")
        .groupBy("outpatient_id", "code")
        .agg(count("*").cast("int").alias("times"))
        .groupBy(col("outpatient_id").alias("id"))
        .agg(sort_array(collect_list(struct("code", "times"))).alias("tallies"))
    )
    codes = flatten(
        transform("tallies", lambda entry: array_repeat(entry.code, entry.times))
    )
    patients = (
        _filter_cohort_patients(source, cohort)
        .dropDuplicates(["id"])
        .join(symptom_counts, "id")
    )
    return patients.withColumn("symptom_codes", array_join(codes, ",")).select(
        DATASETS["patients"].schema.names
    )


def extract_treatments(source: OperationalTables, cohort: DataFrame) -> DataFrame:
    """Return the cohort patients' treatments with ids mapped to codes, dropping rows with an unknown id."""
    treatments = source.treatments
    for list_name, (id_column, code_column) in CODED_COLUMNS.items():
        codes = get_code_list(source.code_lists, list_name).selectExpr(
            f"id AS {id_column}", f"code AS {code_column}"
        )
        treatments = treatments.join(broadcast_if_small(codes), id_column)
    patient_ids = (
        _filter_cohort_patients(source, cohort)
        .selectExpr("id AS outpatient_id")
        .distinct()
    )
    hot_keys = source.skew.patients_of_treatments
    cohort_treatments = salted_join(
        treatments, patient_ids, "outpatient_id", "left_semi", hot=hot_keys, row_id="id"
    )
    return cohort_treatments.select(DATASETS["treatments"].schema.names)


def extract_countries(countries: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the distinct countries with a known sub-region."""
    valid_countries = countries.join(
        subregions(code_lists), "sub_region_code", "left_semi"
    )
    return valid_countries.select(DATASETS["countries"].schema.names).distinct()


def extract_cohort(
    source: OperationalTables, inquiries: Iterable[int] = COHORT_INQUIRIES
) -> Landing:
    """Extract all seven landing datasets for the same cohort."""
    cohort = cohort_surveys(source.surveys, inquiries)
    return Landing(
        treatments=extract_treatments(source, cohort),
        patients=extract_patients(source, cohort),
        units=cohort_units(source.units, cohort),
        surveys=cohort,
        institutions=cohort_institutions(
            source.institutions, cohort, source.countries, source.code_lists
        ),
        countries=extract_countries(source.countries, source.code_lists),
        subregions=subregions(source.code_lists)
        .dropna(subset="sub_region_code")
        .distinct(),
    )


def export_landing_zone(
    source: OperationalTables, folder: str, inquiries: Iterable[int] = COHORT_INQUIRIES
) -> DataFrame:
    """Write the cohort to a landing folder, overwriting any previous export, and return (dataset, row_count)."""
    spark = source.surveys.sparkSession
    write_landing(extract_cohort(source, inquiries), folder)
    exported = read_landing(spark, folder)
    return count_rows(
        spark,
        {dataset.name: getattr(exported, key) for key, dataset in DATASETS.items()},
    )


def _filter_cohort_patients(source: OperationalTables, cohort: DataFrame) -> DataFrame:
    """Return the patient rows whose unit belongs to a cohort survey, including duplicates."""
    unit_ids = cohort_units(source.units.select("id", "survey_id"), cohort).selectExpr(
        "id AS unit_registration_id"
    )
    hot_keys = source.skew.units_of_patients
    return salted_join(
        source.patients,
        unit_ids,
        "unit_registration_id",
        "left_semi",
        hot=hot_keys,
        row_id="id",
    )
