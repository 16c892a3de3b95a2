"""Care setting enrichment for analyses that count each patient and unit once.

The loads in `star` use the same join keys but keep duplicates, because the warehouse must reflect the delivered data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stewardlake.operators.salting import salted_join
from stewardlake.sources.landing import Landing
from stewardlake.warehouse.star import enrich_units_with_institution


def enrich_patients_with_setting(patients_df: DataFrame, landing: Landing) -> DataFrame:
    """Add unit, survey and institution columns to rows derived from `landing.patients`.

    Unmatched join keys produce nulls.
    """
    units_df = landing.units.select(
        "id", "survey_id", "survey_date", "medical_specialty_type"
    ).dropDuplicates(["id"])
    care_settings_df = enrich_units_with_institution(landing, units_df)
    hot_keys = landing.skew.units_of_patients
    return salted_join(
        patients_df,
        care_settings_df,
        "unit_registration_id",
        "left",
        hot=hot_keys,
        row_id="id",
    )


def enrich_treatments_with_setting(
    treatments_df: DataFrame, landing: Landing
) -> DataFrame:
    """Add survey_date and the survey's institution_id to rows derived from `landing.treatments`.

    Treatments with no matching patient, unit or survey are dropped.
    """
    skew = landing.skew
    surveys_df = landing.surveys.selectExpr(
        "id AS survey_id", "id_institution AS institution_id"
    )
    units_df = salted_join(
        landing.units.dropDuplicates(["id"]),
        surveys_df,
        "survey_id",
        hot=skew.surveys_of_units,
    )
    care_settings_df = units_df.selectExpr(
        "id AS unit_registration_id", "survey_date", "institution_id"
    )
    # Deduplicating by id alone would make the join reuse this shuffle, so Spark could not split unsalted skewed keys.
    patients_df = landing.patients.selectExpr(
        "id AS outpatient_id", "unit_registration_id"
    ).distinct()
    joined_df = salted_join(
        treatments_df,
        patients_df,
        "outpatient_id",
        hot=skew.patients_of_treatments,
        row_id="id",
    )
    return salted_join(
        joined_df,
        care_settings_df,
        "unit_registration_id",
        hot=skew.units_of_treatments,
        row_id="id",
    )
