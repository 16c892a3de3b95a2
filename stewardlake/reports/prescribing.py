"""Reports on prescribing patterns and quality, based on the current version of each treatment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    upper,
)

from stewardlake.schemas import INDICATORS
from stewardlake.session import materialize
from stewardlake.sources.landing import Landing
from stewardlake.sources.tables import get_code_list
from stewardlake.warehouse.changes import current_treatments
from stewardlake.warehouse.settings import enrich_treatments_with_setting


def guideline_compliance(landing: Landing) -> DataFrame:
    """Compute the compliance rate, YES / (YES + NO), per institution and quality indicator, with the overall rate."""

    def count_answers(indicator: str) -> Column:
        answer = upper(indicator)
        return struct(
            lit(indicator).alias("indicator"),
            count_if(answer == "YES").alias("yes_count"),
            count_if(answer == "NO").alias("no_count"),
        )

    # Aggregate before unpivoting to avoid exploding each treatment into six rows.
    counts = materialize(
        enrich_treatments_with_setting(current_treatments(landing.treatments), landing)
        .groupBy("institution_id")
        .agg(
            count("*").alias("treatments"),
            array(*map(count_answers, INDICATORS)).alias("tallies"),
        )
        .selectExpr("institution_id", "inline(tallies)", "treatments")
    )
    overall_rates = counts.groupBy("indicator").agg(
        expr("try_divide(sum(yes_count), sum(yes_count + no_count)) AS overall_rate")
    )
    return counts.join(broadcast(overall_rates), "indicator").selectExpr(
        "institution_id",
        "indicator",
        "yes_count",
        "no_count",
        "treatments - yes_count - no_count AS other_count",
        "try_divide(yes_count, yes_count + no_count) AS rate",
        "overall_rate",
    )


def institution_drug_mix(landing: Landing) -> DataFrame:
    """Rank each institution's antimicrobials, with their share and cumulative share of its treatments."""
    return _rank_drugs(
        enrich_treatments_with_setting(current_treatments(landing.treatments), landing),
        "institution_id",
    )


def top_drugs_per_diagnosis(
    treatments: DataFrame, code_lists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` antimicrobials for each known diagnosis, with their share of all its treatments."""
    diagnoses = get_code_list(code_lists, "diagnosis").selectExpr(
        "code AS diagnosis_code", "label AS diagnosis_label"
    )
    return (
        _rank_drugs(current_treatments(treatments), "diagnosis_code")
        .filter(col("drug_rank") <= top_n)
        .join(diagnoses, "diagnosis_code")
        .select(
            "diagnosis_code",
            "drug_rank",
            "diagnosis_label",
            "atc5_code",
            "treatments",
            "share",
        )
    )


def co_prescription_pairs(treatments: DataFrame) -> DataFrame:
    """Return drug pairs prescribed to the same patients, with their lift (observed / expected co-occurrence).

    To avoid a self-join on treatments, each patient is aggregated to a regimen (their set of drug codes) and identical
    regimens are counted. Only distinct regimens are exploded into pairs, so the cost scales with the number of drug
    combinations rather than the row count.
    """
    regimens = materialize(
        current_treatments(treatments)
        .filter("outpatient_id IS NOT NULL AND atc5_code IS NOT NULL")
        .groupBy("outpatient_id")
        .agg(sort_array(collect_set("atc5_code")).alias("drugs"))
        .groupBy("drugs")
        .agg(count("*").alias("patients"))
    )
    drug_counts = (
        regimens.selectExpr("explode(drugs) AS drug", "patients")
        .groupBy("drug")
        .sum("patients")
    )
    pairs = (
        regimens.selectExpr("posexplode(drugs) AS (place, drug_a)", "drugs", "patients")
        .selectExpr(
            "drug_a", "slice(drugs, place + 2, size(drugs)) AS later_drugs", "patients"
        )
        # This shuffle also spreads an unusually long regimen across tasks, one row per drug.
        .groupBy("drug_a", "later_drugs")
        .agg(F.sum("patients").alias("patients"))
        .selectExpr("drug_a", "explode(later_drugs) AS drug_b", "patients")
        .groupBy("drug_a", "drug_b")
        .agg(F.sum("patients").alias("patients"))
    )
    total_patients = regimens.agg(F.sum("patients")).scalar()
    lift = (
        col("patients").cast("double")
        * total_patients
        / expr("double(patients_a) * patients_b")
    )
    return (
        pairs.join(drug_counts.toDF("drug_a", "patients_a"), "drug_a")
        .join(drug_counts.toDF("drug_b", "patients_b"), "drug_b")
        .select(
            "drug_a",
            "drug_b",
            "patients",
            "patients_a",
            "patients_b",
            lift.alias("lift"),
        )
    )


def _rank_drugs(df: DataFrame, group_col: str) -> DataFrame:
    """Rank drugs by treatment count per group. Aggregating first limits window partitions to one row per drug code."""
    counts = (
        df.filter("atc5_code IS NOT NULL")
        .groupBy(group_col, "atc5_code")
        .agg(count("*").alias("treatments"))
    )
    window = Window.partitionBy(group_col).orderBy(desc("treatments"), "atc5_code")
    total = F.sum("treatments").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_total = F.sum("treatments").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumns(
        {
            "drug_rank": row_number().over(window),
            "share": col("treatments") / total,
            "cumulative_share": running_total / total,
        }
    )
