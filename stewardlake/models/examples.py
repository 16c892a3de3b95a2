"""Build training examples from prescribing data, with a time-based split so models train only on past data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    sort_array,
    upper,
    when,
)

from stewardlake.functions.cleaning import (
    DRUG_CLASS_LENGTH,
    parse_symptom_codes,
    timestamp_ntz_literal,
)
from stewardlake.models.linear import TEST, TRAIN, tokens
from stewardlake.operators.salting import salted_join
from stewardlake.sources.landing import Landing
from stewardlake.warehouse.changes import current_treatments
from stewardlake.warehouse.settings import enrich_patients_with_setting

LAST_TRAINING_INQUIRY = 35
TRAINING_CUTOFF = datetime(2026, 1, 1)

# Durations at or above this threshold are sentinel values for "unknown", such as 9999.
IMPLAUSIBLE_DAYS = 1000

_PRESCRIPTION_FEATURES = {
    "drug": "upper(trim(atc5_code))",
    "drug_class": f"left(upper(trim(atc5_code)), {DRUG_CLASS_LENGTH})",
    "diagnosis": "upper(trim(diagnosis_code))",
    "indication": "upper(trim(indication_code))",
    "prescription_type": "upper(trim(prescription_type))",
}


def prescribing_examples(
    landing: Landing, last_training_inquiry: int = LAST_TRAINING_INQUIRY
) -> DataFrame:
    """Return one example per patient, labelled with whether they have any treatment record.

    institution_id is passed through but not used as a feature, so the model cannot absorb hospital prescribing bias.
    """
    treated_df = (
        landing.treatments.selectExpr("outpatient_id AS id")
        .distinct()
        .withColumn("treated", lit(True))
    )
    setting_tokens = tokens(
        age_group="upper(trim(age_group))",
        gender="upper(trim(gender))",
        specialty="medical_specialty_type",
        subtype="institution_subtype_code",
        country="country_code",
    )
    symptom_tokens = coalesce(
        sort_array(parse_symptom_codes(upper("symptom_codes"))), array()
    )
    patients_df = landing.patients.dropDuplicates(["id"]).join(treated_df, "id", "left")
    return enrich_patients_with_setting(patients_df, landing).select(
        col("id").alias("patient_id"),
        "institution_id",
        when(col("id_inquiry") <= last_training_inquiry, TRAIN)
        .otherwise(TEST)
        .alias("data_split"),
        col("treated").isNotNull().alias("label"),
        concat(setting_tokens, symptom_tokens).alias("tokens"),
    )


def deviation_examples(
    landing: Landing, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return one example per current treatment, labelled with drug guideline deviation (null if not assessed)."""
    age_groups_df = landing.patients.selectExpr(
        "id AS outpatient_id", "age_group"
    ).distinct()
    label = expr(
        "CASE upper(drug_according_to_guideline) WHEN 'NO' THEN true WHEN 'YES' THEN false END"
    )
    features = tokens(
        **_PRESCRIPTION_FEATURES,
        reason_noted="upper(reason_in_notes) = 'YES'",
        guideline_exists="upper(reference_guideline_exists)",
        age_group="upper(trim(age_group))",
    )
    treatments_df = current_treatments(landing.treatments)
    hot_keys = landing.skew.patients_of_treatments
    joined_df = salted_join(
        treatments_df, age_groups_df, "outpatient_id", "left", hot=hot_keys, row_id="id"
    )
    return _treatment_examples(joined_df, label, features, cutoff)


def duration_examples(
    treatments_df: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return one example per current treatment, labelled with its intended duration in days (null if implausible)."""
    days = col("therapy_intended_duration")
    label = when((days > 0) & (days < IMPLAUSIBLE_DAYS), days)
    return _treatment_examples(
        current_treatments(treatments_df),
        label,
        tokens(**_PRESCRIPTION_FEATURES),
        cutoff,
    )


def _treatment_examples(
    df: DataFrame, label: Column, features: Column, cutoff: datetime
) -> DataFrame:
    is_before_cutoff = col("exported_at") < timestamp_ntz_literal(cutoff)
    split = (
        when(label.isNull(), "unlabelled").when(is_before_cutoff, TRAIN).otherwise(TEST)
    )
    return df.select(
        col("id").alias("treatment_id"),
        split.alias("data_split"),
        label.alias("label"),
        features.alias("tokens"),
    )
