"""Pre-aggregated OLAP cube that lets dashboards roll up and drill down without scanning the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when

from stewardlake.functions.cleaning import drug_class
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.warehouse.schema import FACT

# Levels of each hierarchy, from coarsest to finest. `ALL` is the grand total level above them.
HIERARCHIES = {
    "place": ("sub_region_code", "country_iso"),
    "time": ("year", "period_seq_number"),
    "drug": ("drug_class", "atc5_code"),
}
ALL = "all"

_MEASURES = ("treatments", "timed_treatments", "therapy_days")


def build_treatment_cube(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate treatment counts and intended therapy_days for every combination of `HIERARCHIES` levels.

    place_level, time_level and drug_level hold each row's aggregation level, which distinguishes subtotals from groups
    with a null place, time or drug. timed_treatments counts treatments with a duration, for computing mean durations.
    """
    # Pre-aggregate the fact table by key so the joins and the 27 grouping sets do not process individual treatments.
    facts_by_key = star_tables[FACT].groupBy(
        col("geographic_id").cast("bigint").alias("geographic_id"),
        col("survey_id").cast("bigint").alias("survey_id"),
        "atc5_code",
    )
    preaggregated_df = (
        facts_by_key.agg(
            count("*").alias("treatments"),
            count("therapy_intended_duration").alias("timed_treatments"),
            F.sum("therapy_intended_duration").alias("therapy_days"),
        )
        .join(
            broadcast_if_small(star_tables["dim_geographic"]), "geographic_id", "left"
        )
        .join(star_tables["dim_survey"], "survey_id", "left")
        .withColumns({name: col(name).cast("int") for name in HIERARCHIES["time"]})
        .withColumn("drug_class", drug_class(col("atc5_code")))
    )
    group_columns = list(chain(*HIERARCHIES.values()))
    measure_sums = [F.sum(name).alias(name) for name in _MEASURES]
    rollups = (
        [levels[:depth] for depth in range(len(levels) + 1)]
        for levels in HIERARCHIES.values()
    )
    return (
        preaggregated_df.groupBy(group_columns)
        .agg(*measure_sums)
        .groupingSets(
            [list(chain(*combination)) for combination in product(*rollups)],
            *group_columns,
        )
        .agg(*map(_build_level_column, HIERARCHIES), *measure_sums)
        .withColumn("therapy_days", col("therapy_days").cast("decimal(20,2)"))
    )


def _build_level_column(hierarchy: str) -> Column:
    level_exprs = (
        when(grouping(level) == 0, level) for level in reversed(HIERARCHIES[hierarchy])
    )
    return coalesce(*level_exprs, lit(ALL)).alias(f"{hierarchy}_level")
