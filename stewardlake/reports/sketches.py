"""Approximate aggregates using bounded-size sketches: a single pass, with shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from stewardlake.functions.cleaning import drug_class
from stewardlake.operators.distributions import QUARTILES

DOSE_MEASURES = ("single_unit_dose", "daily_doses", "therapy_intended_duration")

# A quartile's rank error is at most 1 / QUARTILE_ACCURACY of the group size.
QUARTILE_ACCURACY = 1000

# A patient sketch keeps 2 ** 13 hashes (64 KiB). It is exact up to that cardinality, with 1.1% standard error above it.
SKETCH_LOG_SIZE = 13


def approximate_quartiles(
    treatments: DataFrame, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum per drug class and dose measure."""
    unpivoted_df = (
        treatments.filter("atc5_code IS NOT NULL")
        .withColumn("drug_class", drug_class(col("atc5_code")))
        .unpivot("drug_class", list(DOSE_MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
    )
    value = col("value").cast("double")
    quartiles = percentile_approx(value, list(QUARTILES.values()), accuracy)
    return unpivoted_df.groupBy("drug_class", "measure").agg(
        count("*").alias("value_count"),
        F.min(value).alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value).alias("maximum"),
    )


def patient_sketches(treatments: DataFrame) -> DataFrame:
    """Compute row_count and a theta sketch of distinct patients per drug class and export month.

    A theta sketch retains the smallest hashes, so it is unaffected by row order and duplicates.
    Sketches from later deliveries can be appended to those already stored.
    """
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("outpatient_id"), SKETCH_LOG_SIZE)
    month = substring(col("exported_at").cast("date").cast("string"), 1, 7)
    return (
        treatments.filter("atc5_code IS NOT NULL AND outpatient_id IS NOT NULL")
        .groupBy(
            drug_class(col("atc5_code")).alias("drug_class"),
            month.alias("export_month"),
        )
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def treated_patient_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate patient counts per class and month, per class (null month) and overall (both null)."""
    aggregations = (
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LOG_SIZE)).alias(
            "patients"
        ),
    )
    grouping_sets = [["drug_class", "export_month"], ["drug_class"]]
    class_totals_df = sketches.groupingSets(
        grouping_sets, "drug_class", "export_month"
    ).agg(*aggregations)
    return class_totals_df.unionByName(
        sketches.agg(*aggregations), allowMissingColumns=True
    )
