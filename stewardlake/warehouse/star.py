"""Build the star schema rows from the landing datasets, before type casting and schema validation.

All joins are left joins: a missing parent produces nulls and a duplicate parent fans out the row. Catalyst does not
reorder outer joins, so the small tables are joined first to minimize joins involving the two large tables. Joins
between growing tables are salted; Spark broadcasts the countries and the code lists.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from stewardlake.functions.cleaning import (
    DEFAULT_PERIOD,
    INQUIRY_PERIODS,
    inquiry_period,
    normalize_flag,
)
from stewardlake.operators.lookups import BucketedLookup
from stewardlake.operators.salting import HotKeys, salted_join
from stewardlake.operators.sizing import broadcast_if_small, estimate_size_bytes
from stewardlake.session import materialize
from stewardlake.sources.formats import DENSE_PARQUET
from stewardlake.sources.landing import Landing
from stewardlake.sources.tables import get_code_list
from stewardlake.warehouse.schema import FACT

_UNIT_KEYS = ("survey_id", "geographic_id")


def dim_patient(landing: Landing) -> DataFrame:
    """Build the patient dimension from all surveyed patients, including untreated patients."""
    return landing.patients.selectExpr(
        "id AS patient_id", "age_group", "gender", "symptom_codes"
    )


def dim_geographic(landing: Landing) -> DataFrame:
    """Build the geographic dimension: each country with its surrogate key and sub-region name."""
    return _assign_country_keys(landing).join(
        landing.subregions, "sub_region_code", "left"
    )


def dim_survey(
    landing: Landing,
    periods: Mapping[int, tuple[int, int]] = INQUIRY_PERIODS,
    default: tuple[int, int] = DEFAULT_PERIOD,
) -> DataFrame:
    """Build the survey dimension, mapping each survey's inquiry number to a year and period."""
    period = inquiry_period(col("id_inquiry"), periods, default)
    return landing.surveys.withColumn("period", period).selectExpr(
        "id AS survey_id", "period.*"
    )


def dim_department(landing: Landing) -> DataFrame:
    """Build the department dimension. Institution columns are null if a unit has no matching survey or institution."""
    renames = {
        "unit_registration_id": "department_id",
        "medical_specialty_type": "medical_specialty_type_code",
    }
    return enrich_units_with_institution(landing).withColumnsRenamed(renames)


def build_code_dimension(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Build a dimension table from a code list."""
    return get_code_list(code_lists, list_name).withColumnRenamed(
        "id", f"{list_name}_id"
    )


def enrich_units_with_institution(
    landing: Landing, units_df: DataFrame | None = None
) -> DataFrame:
    """Add survey and institution columns to `units_df` (default: all units), keyed by unit_registration_id."""
    units_df = landing.units if units_df is None else units_df
    surveys_df = salted_join(
        landing.surveys.selectExpr("id AS survey_id", "id_inquiry", "id_institution"),
        landing.institutions.withColumn("id_institution", col("institution_id")),
        "id_institution",
        "left",
        hot=landing.skew.institutions_of_surveys,
        row_id="survey_id",
    )
    joined_df = salted_join(
        units_df,
        surveys_df,
        "survey_id",
        "left",
        hot=landing.skew.surveys_of_units,
        row_id="id",
    )
    return joined_df.withColumnRenamed("id", "unit_registration_id")


def build_patient_keys(landing: Landing) -> DataFrame:
    """Return (patient_id, survey_id, geographic_id) per patient. survey_id comes from the unit, even if unmatched."""
    joined_df = _join_unit_columns(
        landing.patients,
        _resolve_unit_keys(landing),
        landing,
        landing.skew.units_of_patients,
    )
    return joined_df.selectExpr(
        "id AS patient_id", "survey_id", "int(geographic_id) AS geographic_id"
    )


def enrich_treatments(
    landing: Landing,
    join_lookups: Callable[[DataFrame], DataFrame],
    unit_exprs: Sequence[str],
) -> DataFrame:
    """Enrich each treatment with patient columns (prefixed 'patient_') and `unit_exprs` for the patient's unit.

    `unit_exprs` are SQL expressions over the columns of `enrich_units_with_institution` and any that `join_lookups` adds.
    """
    units_df = enrich_units_with_institution(landing)
    joined_df = landing.joined_treatments
    if joined_df is None:
        unit_columns_df = join_lookups(units_df).selectExpr(
            "unit_registration_id", *unit_exprs
        )
        return _join_unit_columns(
            _join_treatments_to_patients(landing),
            unit_columns_df,
            landing,
            landing.skew.units_of_treatments,
        )
    return join_lookups(joined_df).selectExpr(
        "unit_registration_id", *joined_df.drop(*units_df.columns).columns, *unit_exprs
    )


def materialize_patient_join(landing: Landing) -> Landing:
    """Materialize the join of treatments, patients and units so the fact table and the documents can both reuse it."""
    units_df = enrich_units_with_institution(landing)
    joined_df = _join_unit_columns(
        _join_treatments_to_patients(landing),
        units_df,
        landing,
        landing.skew.units_of_treatments,
    )
    new_landing = dataclasses.replace(
        landing, joined_treatments=materialize(joined_df, file_format=DENSE_PARQUET)
    )
    vars(new_landing)["skew"] = landing.skew
    return new_landing


def fact_treatments(landing: Landing, code_lists: DataFrame) -> DataFrame:
    """Build the treatment fact rows with patient weights, dimension keys and codes validated against the code lists."""
    enriched_df = enrich_treatments(
        landing, lambda df: _with_geographic_id(df, landing), _UNIT_KEYS
    )
    return build_fact_rows(enriched_df, code_lists)


def build_patient_lookup(landing: Landing) -> BucketedLookup:
    """Build a lookup of the fact table's non-treatment columns, one row per outpatient_id, for incremental loads."""
    patients_df = landing.patients.select(
        "id", "unit_registration_id", "weight", "birth_weight"
    )
    joined_df = salted_join(
        # The lookup also deduplicates, but a heavily duplicated key would skew one of its buckets first.
        patients_df.distinct() if landing.skew.repeated_patients else patients_df,
        _resolve_unit_keys(landing, landing.units.select("id", "survey_id").distinct()),
        "unit_registration_id",
        "left",
        hot=landing.skew.units_of_patients,
        row_id="id",
    )
    return BucketedLookup(
        _prefix_patient_columns(joined_df),
        "outpatient_id",
        estimate_size_bytes(patients_df),
    )


def resolve_code_id(
    treatments_df: DataFrame, code_lists: DataFrame, list_name: str
) -> DataFrame:
    """Add `<list_name>_id`, set to `<list_name>_code` if the code list has an exact match and null otherwise."""
    codes_df = get_code_list(code_lists, list_name).select("code").distinct()
    lookup_df = codes_df.selectExpr(
        f"code AS {list_name}_code", f"code AS {list_name}_id"
    )
    return treatments_df.join(
        broadcast_if_small(lookup_df), f"{list_name}_code", "left"
    )


def build_fact_rows(treatments_df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Build fact rows from treatments already enriched with the columns from `build_patient_lookup`."""
    for list_name in ("diagnosis", "indication"):
        treatments_df = resolve_code_id(treatments_df, code_lists, list_name)
    return treatments_df.withColumns(
        {
            "treatment_id": col("id"),
            "department_id": col("unit_registration_id"),
            "therapy_intended_duration_known": normalize_flag(
                col("therapy_intended_duration_known")
            ),
            "geographic_id": col("geographic_id").cast("string"),
            "survey_id": col("survey_id").cast("string"),
        }
    )


def build_star_rows(landing: Landing, code_lists: DataFrame) -> dict[str, DataFrame]:
    """Build the DataFrames for all seven tables, keyed by table name."""
    return {
        "dim_patient": dim_patient(landing),
        "dim_geographic": dim_geographic(landing),
        "dim_survey": dim_survey(landing),
        "dim_department": dim_department(landing),
        "dim_diagnosis": build_code_dimension(code_lists, "diagnosis"),
        "dim_indication": build_code_dimension(code_lists, "indication"),
        FACT: fact_treatments(landing, code_lists),
    }


def _join_treatments_to_patients(landing: Landing) -> DataFrame:
    landing.skew.sample_all()
    return salted_join(
        landing.treatments,
        _prefix_patient_columns(landing.patients),
        "outpatient_id",
        "left",
        hot=landing.skew.patients_of_treatments,
        repeated=landing.skew.repeated_patients,
        row_id="id",
    )


def _prefix_patient_columns(patients_df: DataFrame) -> DataFrame:
    attributes = ("age_group", "gender", "weight", "birth_weight", "symptom_codes")
    return patients_df.withColumnsRenamed(
        {"id": "outpatient_id", **{name: f"patient_{name}" for name in attributes}}
    )


def _assign_country_keys(landing: Landing) -> DataFrame:
    """Assign surrogate keys in ISO code order rather than file order, so they are deterministic across runs."""
    countries_df = landing.countries.withColumnsRenamed(
        {"iso": "country_iso", "name": "country_name"}
    )
    # An unpartitioned window is safe: there are only a few hundred countries, regardless of treatment volume.
    window_spec = Window.orderBy(
        asc_nulls_last("country_iso"), "country_name", "sub_region_code"
    )
    return countries_df.withColumn("geographic_id", row_number().over(window_spec) - 1)


def _with_geographic_id(df: DataFrame, landing: Landing) -> DataFrame:
    countries_df = _assign_country_keys(landing).selectExpr(
        "country_iso AS country_code", "geographic_id"
    )
    return df.join(broadcast_if_small(countries_df), "country_code", "left")


def _resolve_unit_keys(
    landing: Landing, units_df: DataFrame | None = None
) -> DataFrame:
    enriched_df = _with_geographic_id(
        enrich_units_with_institution(landing, units_df), landing
    )
    return enriched_df.select("unit_registration_id", *_UNIT_KEYS)


def _join_unit_columns(
    df: DataFrame, units_df: DataFrame, landing: Landing, hot_keys: HotKeys
) -> DataFrame:
    duplicate_keys = landing.skew.repeated_units
    return salted_join(
        df,
        units_df,
        "unit_registration_id",
        "left",
        hot=hot_keys,
        repeated=duplicate_keys,
        row_id="id",
    )
