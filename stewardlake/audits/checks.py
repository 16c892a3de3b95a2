"""Data quality checks for rows that a load would silently reject, drop or duplicate."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    lower,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, StringType, StructField

from stewardlake.cohort.extraction import CODED_COLUMNS
from stewardlake.functions.cleaning import NULL_MARKERS
from stewardlake.operators.conform import type_violation
from stewardlake.operators.sizing import broadcast_if_small
from stewardlake.reports.prevalence import counts_per_period
from stewardlake.schemas import INDICATORS
from stewardlake.sources.landing import Landing
from stewardlake.sources.tables import Tables
from stewardlake.warehouse.schema import FACT, STAR

# (child table, foreign key, parent table, parent key) for each relationship from treatments up to countries.
FOREIGN_KEYS = (
    ("treatments", "outpatient_id", "outpatients", "id"),
    ("outpatients", "unit_registration_id", "unit_registrations", "id"),
    ("unit_registrations", "survey_id", "surveys", "id"),
    ("surveys", "id_institution", "institutions", "institution_id"),
    ("institutions", "country_code", "countries", "iso"),
)


def _get_target_types(
    table: str, *columns: str, **renamed_columns: str
) -> dict[str, DataType]:
    column_mapping = {**dict(zip(columns, columns)), **renamed_columns}
    return {
        source: STAR[table][target].dataType
        for source, target in column_mapping.items()
    }


# Target type of each source column that is loaded into the warehouse unchanged.
WAREHOUSE_TYPES = {
    "treatments": _get_target_types(
        FACT,
        *("outpatient_id", "atc5_code", "prescription_type", "dose_unit", *INDICATORS),
        *("single_unit_dose", "daily_doses", "therapy_intended_duration"),
        id="treatment_id",
    ),
    "outpatients": {
        **_get_target_types(
            "dim_patient", "age_group", "gender", "symptom_codes", id="patient_id"
        ),
        **_get_target_types(
            FACT,
            unit_registration_id="department_id",
            weight="patient_weight",
            birth_weight="patient_birth_weight",
        ),
    },
    "unit_registrations": _get_target_types(
        "dim_department",
        "nbr_of_doctors",
        "nbr_of_pharmacists",
        id="department_id",
        medical_specialty_type="medical_specialty_type_code",
    ),
}


def find_type_violations(tables: Tables | Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that violate their warehouse column type, by source table, row id and column."""

    def find_table_violations(table: str) -> DataFrame:
        target_types = WAREHOUSE_TYPES[table]
        problems = tables[table].select(
            col("id").alias("row_id"),
            *(
                type_violation(name, data_type).alias(name)
                for name, data_type in target_types.items()
            ),
        )
        # Drop valid rows before unpivoting.
        unpivoted = problems.dropna("all", subset=list(target_types)).unpivot(
            "row_id", None, "column_name", "problem"
        )
        return unpivoted.filter("problem IS NOT NULL").selectExpr(
            f"'{table}' AS source_table", "*"
        )

    violations = reduce(DataFrame.union, map(find_table_violations, WAREHOUSE_TYPES))
    return violations.groupBy(violations.columns).agg(F.count("*").alias("row_count"))


def audit_foreign_keys(tables: Tables | Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows with a null key, no parent, or multiple parents (join fan-out)."""

    def count_child_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("children"))), lit(0))

    def audit_relationship(
        child: str, foreign_key: str, parent: str, parent_key: str
    ) -> DataFrame:
        # Count both sides per key in a single aggregation; unlike a join, it is not skewed by hot keys.
        child_keys = tables[child].selectExpr(
            f"{foreign_key} AS key", "true AS is_child"
        )
        key_counts = (
            child_keys.union(tables[parent].selectExpr(parent_key, "false"))
            .groupBy("key")
            .agg(
                expr("count_if(is_child) AS children"),
                expr("count_if(NOT is_child) AS parents"),
            )
        )
        is_orphan = col("key").isNotNull() & (col("parents") == 0)
        return key_counts.agg(
            lit(f"{child}.{foreign_key}").alias("link"),
            count_child_rows(lit(True)).alias("child_rows"),
            count_child_rows(col("key").isNull()).alias("null_rows"),
            count_child_rows(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            count_child_rows(col("key").isNotNull() & (col("parents") > 1)).alias(
                "multiplied_rows"
            ),
        )

    return reduce(
        DataFrame.union,
        (audit_relationship(*relationship) for relationship in FOREIGN_KEYS),
    )


def find_unknown_codes(treatments: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Find codes missing from their code list, suggesting a valid code that differs only in case or padding."""
    code_columns = {
        list_name: code_column for list_name, (_, code_column) in CODED_COLUMNS.items()
    }
    used_codes = treatments.unpivot(
        "id", list(code_columns.values()), "column_name", "code"
    ).filter("code IS NOT NULL")
    when_clauses = " ".join(
        f"WHEN '{list_name}' THEN '{column}'"
        for list_name, column in code_columns.items()
    )
    valid_codes = code_lists.selectExpr(
        f"CASE list_name {when_clauses} END AS column_name", "code"
    )
    normalized_code = lower(trim("code")).alias("loose_code")
    suggestions = valid_codes.groupBy("column_name", normalized_code).agg(
        F.min("code").alias("suggestion")
    )
    return (
        used_codes.join(
            broadcast_if_small(valid_codes), ["column_name", "code"], "left_anti"
        )
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("id").alias("treatment_count"),
        )
        .select("*", normalized_code)
        .join(broadcast_if_small(suggestions), ["column_name", "loose_code"], "left")
        .drop("loose_code")
    )


def find_sub_region_conflicts(landing: Landing) -> DataFrame:
    """Find institutions whose sub-region differs from their country's, with affected patient and treatment counts.

    The flat documents use the former and the star schema the latter, so their regional totals differ by these counts.
    """
    institutions = landing.institutions.selectExpr(
        "institution_id", "country_code", "sub_region_code AS own_sub_region"
    )
    countries = landing.countries.selectExpr(
        "iso AS country_code", "sub_region_code AS country_sub_region"
    )
    institution_totals = (
        counts_per_period(landing)
        .groupBy("institution_id")
        .agg(
            F.sum("patients").alias("patients"), F.sum("treatments").alias("treatments")
        )
    )
    return (
        institutions.join(broadcast_if_small(countries), "country_code")
        .filter("own_sub_region IS DISTINCT FROM country_sub_region")
        .join(institution_totals, "institution_id", "left")
        .select(
            "institution_id",
            "country_code",
            "own_sub_region",
            "country_sub_region",
            "patients",
            "treatments",
        )
        .fillna(0, ["patients", "treatments"])
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, plus null marker count and max length for strings."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    def to_string_expr(field: StructField) -> str:
        # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to a different string.
        return f"string(`{field.name}`{' + 0' if isinstance(field.dataType, FractionalType) else ''})"

    fields = df.schema.fields
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(map(to_string_expr, fields))})) AS (place, value)"
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    value_counts = unpivoted.groupBy("place", "value").count().union(placeholders)

    position = col("place")
    value = col("value")
    count = col("count")
    is_string = position.isin(
        [
            index
            for index, field in enumerate(fields)
            if isinstance(field.dataType, StringType)
        ]
    )
    return (
        value_counts.groupBy("place")
        .agg(
            lit(table).alias("table_name"),
            lit(df.columns)[position].alias("column_name"),
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            when(
                is_string, F.sum(when(value.isin(*NULL_MARKERS), count).otherwise(0))
            ).alias("marker_count"),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
        .drop("place")
    )
