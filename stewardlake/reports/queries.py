"""Run the reports on a folder of Parquet tables. Any output is written to a new subfolder of the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardlake.reports import daily, dosing, prescribing, prevalence, sketches
from stewardlake.session import materialize, scratch_folder
from stewardlake.sources.formats import COMMA_DELIMITED
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Store, append
from stewardlake.sources.tables import Tables


def drug_class_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count treatments per drug class, ranked by descending frequency."""
    return daily.drug_class_frequency(Tables(spark, folder)["treatments"])


def prescription_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count treatments per prescription type, ranked by descending frequency."""
    return daily.prescription_type_frequency(Tables(spark, folder)["treatments"])


def gender_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count surveyed patients per gender, ranked by descending frequency."""
    return daily.gender_frequency(Tables(spark, folder)["outpatients"])


def duration_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for intended therapy duration per drug class."""
    return daily.duration_box_stats(Tables(spark, folder)["treatments"])


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return treatments whose intended duration is outside the box plot fences for their drug class."""
    return daily.duration_outliers(Tables(spark, folder)["treatments"]).selectExpr(
        "id AS treatment_id",
        "exported_at",
        "drug_class",
        "therapy_intended_duration",
        "side",
        "fence",
    )


def weight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count treatments in 15 kg patient weight bins from 0 to 150 kg."""
    tables = Tables(spark, folder)
    weights = daily.treated_patient_weights(tables["treatments"], tables["outpatients"])
    return daily.weight_histogram(weights, counted_by="treatments")


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics (count, mean, spread and quartiles) for the five numeric treatment measures."""
    tables = Tables(spark, folder)
    weights = daily.treated_patient_weights(tables["treatments"], tables["outpatients"])
    doses = tables["treatments"].selectExpr(*sketches.DOSE_MEASURES, "1 AS treatments")
    return daily.describe_measures(
        weights.unionByName(doses, allowMissingColumns=True), counted_by="treatments"
    )


def approx_measure_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of dose and duration per drug class."""
    return sketches.approximate_quartiles(Tables(spark, folder)["treatments"])


def approx_treated_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Store a patient sketch per drug class and month, and estimate distinct patients from the stored sketches."""
    store = Store(spark, scratch_folder(spark, "sketches"))
    store.commit(
        append(
            "patient_sketches",
            sketches.patient_sketches(Tables(spark, folder)["treatments"]),
        )
    )
    return sketches.treated_patient_totals(store.read("patient_sketches"))


def patient_research_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one analysis-ready row per patient, and export the result as CSV for statistical software."""
    research_df = materialize(
        prevalence.patient_research_table(_load_landing(spark, folder))
    )
    COMMA_DELIMITED.write(research_df, scratch_folder(spark, "research-table"))
    return research_df


def prescribing_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of patients treated per period at the country, sub-region and world levels."""
    return prevalence.prescribing_prevalence(_load_landing(spark, folder))


def prevalence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each institution's prevalence with its previous survey and with other institutions in its country."""
    return prevalence.prevalence_trend(_load_landing(spark, folder))


def symptom_prescribing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of patients treated per symptom and age group."""
    return prevalence.symptom_prescribing_rates(_load_landing(spark, folder))


def guideline_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each institution's compliance rate on the six quality indicators, with the overall rate."""
    return prescribing.guideline_compliance(_load_landing(spark, folder))


def institution_drug_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the antimicrobials each institution prescribes, with their share of its treatments."""
    return prescribing.institution_drug_mix(_load_landing(spark, folder))


def top_drugs_per_diagnosis(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Return the most frequently prescribed antimicrobials for each diagnosis."""
    tables = Tables(spark, folder)
    return prescribing.top_drugs_per_diagnosis(
        tables["treatments"], tables["code_lists"], top
    )


def co_prescription_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-prescribed antimicrobial pairs with their lift (observed / expected co-occurrence)."""
    return prescribing.co_prescription_pairs(Tables(spark, folder)["treatments"])


def weight_dose_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between patient weight and daily dose per antimicrobial and age group."""
    return dosing.weight_dose_correlation(_load_landing(spark, folder))


def dose_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return treatments whose dose per kilogram is an extreme outlier for their drug and age group."""
    return dosing.dose_outliers(_load_landing(spark, folder))


def _load_landing(spark: SparkSession, folder: str) -> Landing:
    return Landing.from_tables(Tables(spark, folder))
