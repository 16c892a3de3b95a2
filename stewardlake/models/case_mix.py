"""Case-mix adjustment: compare each institution's prescribing with what is expected for its patient population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def observed_to_expected(scored_patients: DataFrame) -> DataFrame:
    """Compute treated and expected patient counts per institution_id from a boolean `label` and its `estimate`.

    A prescribing_ratio above 1 means more prescribing than the case mix explains. z_score measures the excess in
    standard deviations, so that a small clinic is not flagged for what may be random variation.
    """
    return (
        scored_patients.filter("institution_id IS NOT NULL")
        .groupBy("institution_id")
        .agg(
            expr("count(*) AS patients"),
            expr("count_if(label) AS treated"),
            expr("sum(estimate) AS expected"),
            expr("sum(estimate * (1 - estimate)) AS variance"),
        )
        .selectExpr(
            "* EXCEPT (variance)",
            "try_divide(treated, expected) AS prescribing_ratio",
            "try_divide(treated - expected, sqrt(variance)) AS z_score",
        )
    )
