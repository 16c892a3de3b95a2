"""Ad hoc SQL queries over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stewardlake.operators.sizing import broadcast_if_small

# Fixed-size dimensions to broadcast. Shuffling the fact table on their low-cardinality keys would cause skew.
STATIC_DIMENSIONS = ("dim_geographic", "dim_diagnosis", "dim_indication")


class InvalidStatementError(ValueError):
    """Raised when a SQL statement cannot be parsed or references unknown tables, columns or parameters."""


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views and run the statement, binding its `:name` markers to `parameters`."""
    for name, df in tables.items():
        (
            broadcast_if_small(df) if name in STATIC_DIMENSIONS else df
        ).createOrReplaceTempView(name)
    try:
        return spark.sql(statement, dict(parameters or {}))
    except AnalysisException as error:
        raise InvalidStatementError(str(error).strip().splitlines()[0]) from error


# Counts treatments, long courses and patients per sub-region, year and indication. The fact table is pre-aggregated by
# survey to avoid skew in the survey join. Each patient has one survey and one country, so patient counts are additive.
GEOGRAPHIC_SLICE = """
WITH per_survey AS (
    SELECT CAST(f.survey_id AS bigint) AS survey_id,
           g.sub_region_name,
           i.label AS indication,
           count(*) AS treatments,
           count_if(f.therapy_intended_duration > :long_days) AS long_courses,
           count(DISTINCT f.outpatient_id) AS patients
    FROM fact_treatments f
    LEFT JOIN dim_geographic g ON g.geographic_id = CAST(f.geographic_id AS bigint)
    LEFT JOIN dim_indication i ON i.code = f.indication_id
    GROUP BY ALL
)
SELECT sub_region_name,
       CAST(s.year AS int) AS year,
       indication,
       sum(treatments) AS treatments,
       sum(long_courses) AS long_courses,
       sum(patients) AS patients
FROM per_survey LEFT JOIN dim_survey s USING (survey_id)
GROUP BY ALL
"""
