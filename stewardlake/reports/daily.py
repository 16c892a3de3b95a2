"""Aggregations behind the six daily report charts. Input rows are not deduplicated.

Pass `by` to compute a report per group. The grouping columns must be non-null and are included in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bround,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    when,
    width_bucket,
)

from stewardlake.functions.cleaning import drug_class
from stewardlake.operators.distributions import Distribution, find_outliers
from stewardlake.operators.ordering import Sequences, number_rows

MEASURES = (
    "patient_weight",
    "patient_birth_weight",
    "single_unit_dose",
    "daily_doses",
    "therapy_intended_duration",
)

# Box plot fences lie this many interquartile ranges below Q1 and above Q3.
FENCE_FACTOR = 1.5

# Summary row label -> corresponding `Distribution.summary` column.
STATISTICS = {
    "count": "value_count",
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "maximum",
}


def frequency_table(
    df: DataFrame, value: Column, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value and assign list_position by descending frequency, breaking ties by value."""
    counts = df.select(*by, value.alias(name)).dropna().groupBy(*by, name).count()
    if by:
        ordered = Sequences.of(
            counts.withColumn("rarity", -col("count")), by, ["rarity", name]
        )
        ranked = ordered.with_preceding(sums={"ahead": lit(1)}).rows.withColumn(
            "list_position", col("ahead") + 1
        )
    else:
        ranked = number_rows(counts, [desc("count"), name], "list_position")
    return ranked.selectExpr(
        *by, name, "count AS frequency", "int(list_position) AS list_position"
    )


def drug_class_frequency(treatments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count treatments per drug class."""
    return frequency_table(treatments, drug_class(col("atc5_code")), "drug_class", by)


def prescription_type_frequency(
    treatments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count treatments per prescription type."""
    return frequency_table(
        treatments, col("prescription_type"), "prescription_type", by
    )


def gender_frequency(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count surveyed patients per gender, including untreated patients."""
    return frequency_table(patients, col("gender"), "gender", by)


def duration_box_stats(treatments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics for intended duration per drug class: quartiles, whiskers and outlier count."""
    durations = Distribution(
        _with_drug_class(treatments), [*by, "drug_class"], "therapy_intended_duration"
    )
    return (
        durations.counts.join(durations.fences(FENCE_FACTOR), durations.keys)
        .groupBy(*durations.keys, "value_count", "q1", "median", "q3")
        .agg(
            expr(
                "least(q1, min(value) FILTER (WHERE value >= low_fence)) AS whisker_low"
            ),
            expr(
                "greatest(q3, max(value) FILTER (WHERE value <= high_fence)) AS whisker_high"
            ),
            expr(
                "sum(if(value BETWEEN low_fence AND high_fence, 0, copies)) AS outlier_count"
            ),
        )
    )


def duration_outliers(treatments: DataFrame) -> DataFrame:
    """Return treatments with outlier durations for their class, adding drug_class, `side` and the `fence` crossed."""
    return find_outliers(
        _with_drug_class(treatments),
        ["drug_class"],
        "therapy_intended_duration",
        FENCE_FACTOR,
    )


def weight_histogram(
    treatments: DataFrame,
    bins: int = 10,
    max_kg: float = 150.0,
    counted_by: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count treatments in equal-width patient_weight bins from 0 to `max_kg`, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. For pre-aggregated input,
    `counted_by` names the column holding each row's treatment count.
    """
    weight = col("patient_weight").cast("double")
    bucket = least(width_bucket(weight, lit(0.0), lit(max_kg), bins), lit(bins))
    frequency = col(counted_by) if counted_by else lit(1)
    binned = treatments.filter(weight.between(0, max_kg)).select(
        *by, bucket.alias("bin"), frequency.alias("copies")
    )
    all_bins = _distinct_groups(treatments, by).select(
        *by, explode(sequence(lit(1), lit(bins))), lit(0)
    )
    bin_num, width = col("bin"), max_kg / bins
    return (
        binned.union(all_bins)
        .groupBy(*by, bin_num.cast("int").alias("bin"))
        .agg(F.sum("copies").alias("frequency"))
        .select(
            *by,
            "bin",
            ((bin_num - 1) * width).alias("lower_kg"),
            (bin_num * width).alias("upper_kg"),
            "frequency",
        )
    )


def describe_measures(
    treatments: DataFrame,
    measures: Sequence[str] = MEASURES,
    counted_by: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the eight `STATISTICS` as rows, with one column per measure, rounded half to even to 2 decimals.

    Nulls are ignored separately for each measure. For pre-aggregated input, `counted_by` names the column holding each
    row's treatment count.
    """
    unpivoted = treatments.unpivot(
        [*by, counted_by] if counted_by else list(by),
        list(measures),
        "measure",
        "amount",
    )
    summaries = Distribution(
        unpivoted, [*by, "measure"], "amount", counted_by
    ).summary()
    if by:
        summaries = summaries.unionByName(
            _distinct_groups(treatments, by), allowMissingColumns=True
        )
    stats = array(
        *(bround(col(name).cast("double"), 2) for name in STATISTICS.values())
    )

    def pivot_measure(measure: str) -> Column:
        # A measure with no values gets only a count of 0; arrays_zip pads the other statistics with nulls.
        return coalesce(
            F.max(when(col("measure") == measure, stats)), lit([0.0])
        ).alias(measure)

    pivoted = summaries.groupBy(*by).agg(
        lit(list(STATISTICS)).alias("statistic"), *map(pivot_measure, measures)
    )
    return pivoted.select(*by, inline(arrays_zip("statistic", *measures)))


def treated_patient_weights(treatments: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each treated patient's weight, birth weight and `treatments` count from the raw tables.

    Aggregating to one row per patient before the join avoids skew.
    """
    counts = treatments.groupBy(col("outpatient_id").alias("id")).agg(
        count("*").alias("treatments")
    )
    return counts.join(patients.dropDuplicates(["id"]), "id").selectExpr(
        "weight AS patient_weight", "birth_weight AS patient_birth_weight", "treatments"
    )


def _distinct_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group. Without `by`, return a single row even if `df` is empty."""
    return (
        df.select(*by).distinct() if by else df.sparkSession.range(1, numPartitions=1)
    )


def _with_drug_class(treatments: DataFrame) -> DataFrame:
    return treatments.filter("atc5_code IS NOT NULL").withColumn(
        "drug_class", drug_class(col("atc5_code"))
    )
