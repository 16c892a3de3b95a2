"""Audits of whether source data is fit to use and share: export latency and re-identification risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, when

from stewardlake.functions.cleaning import parse_survey_date
from stewardlake.operators.distributions import Distribution
from stewardlake.operators.keys import first_per_key
from stewardlake.sources.landing import Landing
from stewardlake.warehouse.settings import (
    enrich_patients_with_setting,
    enrich_treatments_with_setting,
)

# k-anonymity threshold: the minimum number of patients who must share the same quasi-identifiers.
MIN_GROUP_SIZE = 5

# Treatment document fields that someone who knows a patient could use to re-identify them.
QUASI_IDENTIFIERS = (
    "institution_id",
    "survey_date",
    "medical_specialty_type",
    "age_group",
    "gender",
)


def compute_export_delays(landing: Landing) -> DataFrame:
    """Summarize, per institution, the days between a unit's survey date and each treatment's first export.

    Use this to decide when a period's figures can be considered final and which institutions need a reminder.
    Treatments with no matching survey or an invalid survey date are excluded.
    """
    first_exports = enrich_treatments_with_setting(
        first_per_key(landing.treatments, ["id"], ["exported_at"]), landing
    )
    survey_date = parse_survey_date(col("survey_date")).cast("date")
    delays = first_exports.withColumn(
        "days", date_diff(col("exported_at").cast("date"), survey_date)
    )
    return (
        Distribution(delays, ["institution_id"], "days")
        .summary()
        .selectExpr(
            "institution_id",
            "value_count AS treatments",
            "median AS median_days",
            "q3 AS upper_quartile_days",
            "int(maximum) AS longest_days",
        )
    )


def assess_disclosure_risk(
    landing: Landing, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count, per institution, the patients who could be re-identified from treatment documents shared with partners.

    The documents omit the patient id but include the `QUASI_IDENTIFIERS`. unique_patients have a unique combination
    of these values, and exposed_patients belong to a group smaller than `min_group_size` (k-anonymity).
    """
    treated_patient_ids = landing.treatments.selectExpr(
        "outpatient_id AS id"
    ).distinct()
    patients = landing.patients.dropDuplicates(["id"]).join(treated_patient_ids, "id")
    group_sizes = (
        enrich_patients_with_setting(patients, landing)
        .filter("institution_id IS NOT NULL")
        .withColumn("survey_date", parse_survey_date(col("survey_date")))
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(count("*").alias("size"))
    )

    def count_patients(condition: Column) -> Column:
        return F.sum(when(condition, col("size")).otherwise(0))

    return (
        group_sizes.groupBy("institution_id")
        .agg(
            F.sum("size").alias("patients"),
            count_patients(col("size") == 1).alias("unique_patients"),
            count_patients(col("size") < min_group_size).alias("exposed_patients"),
        )
        .withColumn("exposed_share", col("exposed_patients") / col("patients"))
    )
