"""Reports on dose relative to body weight, based on the current version of each treatment."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    create_map,
    expr,
    lit,
    lower,
    stddev_pop,
    try_divide,
    when,
)

from stewardlake.operators.distributions import Distribution, find_outliers
from stewardlake.operators.joins import null_safe_join
from stewardlake.operators.salting import salted_join
from stewardlake.session import materialize
from stewardlake.sources.landing import Landing
from stewardlake.warehouse.changes import current_treatments

# Comparable dose units and their conversion factors to milligrams.
MILLIGRAMS_PER_UNIT = {"mg": 1, "g": 1000}

# Tukey's outer fences: values over this many interquartile ranges beyond the quartiles are extreme outliers.
EXTREME_OUTLIER_FACTOR = 3.0

# Doses are compared within groups of treatments that share these keys.
_PEER_GROUP_KEYS = ["atc5_code", "age_group"]


def weight_normalized_doses(landing: Landing) -> DataFrame:
    """Compute daily_mg and mg_per_kg per treatment.

    Only treatments with a drug code, a positive dose in a known unit and a positive patient weight are included.
    """
    mg_per_unit = create_map(
        *map(lit, chain.from_iterable(MILLIGRAMS_PER_UNIT.items()))
    )
    daily_mg = (
        col("single_unit_dose").cast("double")
        * col("daily_doses")
        * mg_per_unit[lower("dose_unit")]
    )
    doses = (
        current_treatments(landing.treatments)
        .withColumn("daily_mg", daily_mg)
        .filter(
            "atc5_code IS NOT NULL AND daily_mg IS NOT NULL AND single_unit_dose > 0 AND daily_doses > 0"
        )
    )
    weights = (
        landing.patients.filter("weight > 0")
        .selectExpr("id AS outpatient_id", "age_group", "weight")
        .distinct()
    )
    joined = salted_join(
        doses,
        weights,
        "outpatient_id",
        hot=landing.skew.patients_of_treatments,
        row_id="id",
    )
    return joined.selectExpr(
        "id AS treatment_id",
        *_PEER_GROUP_KEYS,
        "weight",
        "daily_mg",
        "daily_mg / weight AS mg_per_kg",
    )


def weight_dose_correlation(landing: Landing) -> DataFrame:
    """Compute the correlation of weight and daily dose, and the median mg/kg, per antimicrobial and age group."""
    doses = materialize(weight_normalized_doses(landing).drop("treatment_id"))
    has_variance = expr("min(weight) < max(weight) AND min(daily_mg) < max(daily_mg)")
    # Avoid `corr`, which fails the job when a group has zero variance.
    pearson = try_divide(
        covar_pop("weight", "daily_mg"), stddev_pop("weight") * stddev_pop("daily_mg")
    )
    correlations = doses.groupBy(_PEER_GROUP_KEYS).agg(
        when(has_variance, F.round(pearson, 6)).alias("correlation")
    )
    medians = Distribution(doses, _PEER_GROUP_KEYS, "mg_per_kg").summary()
    return null_safe_join(medians, correlations, _PEER_GROUP_KEYS).selectExpr(
        *_PEER_GROUP_KEYS,
        "value_count AS treatments",
        "correlation",
        "median AS median_mg_per_kg",
    )


def dose_outliers(
    landing: Landing, factor: float = EXTREME_OUTLIER_FACTOR
) -> DataFrame:
    """Return extreme outliers in `weight_normalized_doses` per drug and age group, with `side` and the `fence` crossed.

    Intended for pharmacist review. Besides real overdoses, it flags weights entered in grams and doses entered in the
    wrong unit, which conform to the warehouse schema and are therefore never rejected on load.
    """
    return find_outliers(
        materialize(weight_normalized_doses(landing)),
        _PEER_GROUP_KEYS,
        "mg_per_kg",
        factor,
    )
