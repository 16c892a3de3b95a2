"""Tests for reports against hand-computed results, and for the error bounds of approximate reports."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from stewardlake.reports import daily, prescribing, queries, sketches
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    run_duckdb_query,
    collect_sorted_tuples,
    write_tables,
)


def make_durations_df(spark, *days):
    return create_df(
        spark,
        "treatments",
        [{"atc5_code": "J01CA04", "therapy_intended_duration": d} for d in days],
    )


def test_box_plot(spark):
    treatments = make_durations_df(spark, 1, 2, 3, 4, 100, None)
    assert collect_sorted_tuples(daily.duration_box_stats(treatments)) == [
        ("J01", 5, 2, 3, 4, 1, 4, 1)
    ]
    outliers = daily.duration_outliers(treatments)
    assert collect_sorted_tuples(
        outliers, "therapy_intended_duration", "side", "fence"
    ) == [(100, "high", 7)]


def test_box_plot_whisker_is_clamped_to_quartile(spark):
    assert collect_sorted_tuples(
        daily.duration_box_stats(make_durations_df(spark, 0, 100, 100, 100)),
        "q1",
        "whisker_low",
    ) == [(75, 75)]


def test_histogram_bin_edges(spark):
    weights = create_df(
        spark,
        "patient_weight float",
        [(-1,), (0,), (14.999999,), (15,), (150,), (151,), (None,)],
    )
    frequencies = [
        frequency
        for _, frequency in collect_sorted_tuples(
            daily.weight_histogram(weights), "bin", "frequency"
        )
    ]
    assert frequencies == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_summary_rounds_half_to_even_and_handles_all_null_measures(spark):
    df = create_df(
        spark,
        "a float, b float, c float",
        [{"a": 1, "b": 0.125}, {"a": 2}, {"a": 3}, {"a": 4}, {}],
    )
    summary = daily.describe_measures(df, ["a", "b", "c"]).toArrow().to_pydict()
    assert summary == {
        "statistic": ["count", "mean", "std", "min", "25%", "50%", "75%", "max"],
        "a": [4, 2.5, 1.29, 1, 1.75, 2.5, 3.25, 4],
        "b": [1, 0.12, None, 0.12, 0.12, 0.12, 0.12, 0.12],
        "c": [0, None, None, None, None, None, None, None],
    }


def test_co_prescription_pairs_count_skewed_patient_as_one_regimen(spark):
    treatments = spark.range(60_000).selectExpr(
        "string(id) AS id",
        "if(id < 2, 'other', 'hot') AS outpatient_id",
        "string(id % 3) AS atc5_code",
        "TIMESTAMP_NTZ '2026-01-01' AS exported_at",
    )
    assert collect_sorted_tuples(prescribing.co_prescription_pairs(treatments)) == [
        ("0", "1", 2, 2, 2, 1.0),
        ("0", "2", 1, 2, 1, 1.0),
        ("1", "2", 1, 2, 1, 1.0),
    ]


@pytest.mark.parametrize("folder", ["awkward_folder", "sample_folder"])
def test_approximate_quartiles_are_within_one_percentile(spark, request, folder):
    folder = request.getfixturevalue(folder)
    treatments = pd.read_parquet(f"{folder}/treatments.parquet")
    treatments["drug_class"] = treatments.atc5_code.str[:3]
    values = treatments.melt("drug_class", sketches.DOSE_MEASURES).dropna()
    groups = {
        key: np.sort(group.value)
        for key, group in values.groupby(["drug_class", "variable"])
    }
    quartiles = records(queries.approx_measure_quartiles(spark, folder))
    actual = {(row["drug_class"], row["measure"]): row for row in quartiles}
    assert actual.keys() == groups.keys()
    for key, sorted_values in groups.items():
        row, last_index = actual[key], len(sorted_values) - 1
        assert (row["value_count"], row["minimum"], row["maximum"]) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (
                sorted_values[math.floor((p - 0.01) * last_index)]
                <= row[name]
                <= sorted_values[math.ceil((p + 0.01) * last_index)]
            )


@pytest.mark.parametrize("folder", ["awkward_folder", "empty_folder"])
def test_sketches_are_exact_at_low_cardinality(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_sql = """
        SELECT left(atc5_code, 3) AS drug_class, strftime(exported_at, '%Y-%m') AS export_month,
               count(*) AS row_count, count(DISTINCT outpatient_id) AS patients
        FROM treatments WHERE atc5_code IS NOT NULL AND outpatient_id IS NOT NULL
        GROUP BY ROLLUP (drug_class, export_month)
    """
    assert_same_rows(
        queries.approx_treated_patients(spark, folder),
        run_duckdb_query(folder, exact_sql),
    )


def test_high_cardinality_sketches_are_within_tolerance_and_ignore_duplicates(spark):
    treatments = spark.range(200_000).selectExpr(
        "'J01' AS atc5_code",
        "string(id) AS outpatient_id",
        f"TIMESTAMP_NTZ '{datetime(2026, 1, 1)}' AS exported_at",
    )
    sketches_df = sketches.patient_sketches(treatments)
    duplicate_sketches_df = sketches.patient_sketches(
        treatments.sample(0.5, seed=0).repartition(3)
    )
    ((estimate,),) = set(
        collect_sorted_tuples(sketches.treated_patient_totals(sketches_df), "patients")
    )
    assert estimate == pytest.approx(200_000, rel=0.05)
    assert set(
        collect_sorted_tuples(
            sketches.treated_patient_totals(sketches_df.union(duplicate_sketches_df)),
            "patients",
        )
    ) == {(estimate,)}


def test_dose_outliers_flag_wrong_weight_and_dose_units(spark, tmp_path):
    cases = [(60 + n, "mg") for n in range(8)] + [(70_000, "mg"), (70, "g"), (70, "IU")]
    patients = [{"id": str(n), "weight": weight} for n, (weight, _) in enumerate(cases)]
    dose = {
        "atc5_code": "J01CA04",
        "single_unit_dose": 500,
        "daily_doses": 3,
        "exported_at": datetime(2026, 1, 1),
    }
    treatments = [
        dose | {"id": str(n), "outpatient_id": str(n), "dose_unit": case[1]}
        for n, case in enumerate(cases)
    ]
    outliers = queries.dose_outliers(
        spark, write_tables(tmp_path, outpatients=patients, treatments=treatments)
    )
    assert collect_sorted_tuples(outliers, "treatment_id", "side") == [
        ("8", "low"),
        ("9", "high"),
    ]
