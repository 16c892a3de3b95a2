"""Tests for cohort extraction from the operational tables."""

from dataclasses import fields, replace
from pathlib import Path

import pytest

from stewardlake.cli import main
from stewardlake.cohort import geography
from stewardlake.cohort.extraction import (
    CODED_COLUMNS,
    OperationalTables,
    export_landing_zone,
    extract_cohort,
)
from stewardlake.cohort.sql import EXTRACT_UNITS
from stewardlake.schemas import LONG, TREATMENTS, extend_schema, without
from stewardlake.sources.landing import read_landing
from stewardlake.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_df,
    read_records,
    run_duckdb_query,
    collect_sorted_tuples,
)


@pytest.fixture
def source(spark):
    treatment_schema = extend_schema(
        without(TREATMENTS, "atc5_code", "diagnosis_code", "indication_code"),
        antimicrobial_id=LONG,
        diagnosis_id=LONG,
        indication_id=LONG,
    )
    code_ids = {"antimicrobial_id": 1, "diagnosis_id": 2, "indication_id": 3}
    codes = {
        "antimicrobial": "J01",
        "diagnosis": "Pneu",
        "indication": "CAI",
        "subtype": "P",
        "subregion": "018",
    }
    patients = [
        ("ill", "in"),
        ("ill", "in"),
        ("symptomless", "in"),
        ("outside", "out"),
        ("lost", None),
    ]
    return OperationalTables(
        surveys=create_df(
            spark,
            "surveys",
            [(1, 30, 7, 1), (2, 37, 7, 1), (3, 29, 8, 1), (4, 30, 8, None)],
        ),
        institutions=create_df(
            spark,
            "institutions",
            [(n, "General Hospital", "NA", "own", "P") for n in (7, 8)],
        ),
        units=create_df(
            spark,
            "unit_registrations",
            [{"id": "in", "survey_id": 1}] * 2 + [{"id": "out", "survey_id": 3}],
        ),
        patients=create_df(
            spark,
            "outpatients",
            [{"id": id_, "unit_registration_id": unit} for id_, unit in patients],
        ),
        symptoms=create_df(
            spark,
            "outpatient_id string, code string",
            [*(("ill", c) for c in "baa"), ("outside", "a")],
        ),
        treatments=create_df(
            spark,
            treatment_schema,
            [
                {
                    **code_ids,
                    "id": "kept",
                    "outpatient_id": "symptomless",
                    "reason_in_notes": 'a|"b"\nc',
                },
                {
                    **code_ids,
                    "id": "unknown diagnosis",
                    "outpatient_id": "ill",
                    "diagnosis_id": 3,
                },
                {**code_ids, "id": "outside the cohort", "outpatient_id": "outside"},
            ],
        ),
        countries=create_df(
            spark, "countries", [("NA", "Namibia", "018"), ("XX", "Nowhere", "18")]
        ),
        code_lists=create_df(
            spark,
            "code_lists",
            [(n, name, codes[name], "label") for n, name in enumerate(codes, 1)],
        ),
    )


def test_export_contains_cohort_with_pseudonymized_names(spark, source, tmp_path):
    counts = dict(collect_sorted_tuples(export_landing_zone(source, str(tmp_path))))
    assert counts == dict.fromkeys(counts, 1) | {"Surveys": 2} and len(counts) == 7

    landing = read_landing(spark, str(tmp_path))
    assert collect_sorted_tuples(landing.institutions) == [
        (7, "7e74c01d", "NA", "018", "P")
    ]
    assert collect_sorted_tuples(landing.patients, "id", "symptom_codes") == [
        ("ill", "a,a,b")
    ]
    assert collect_sorted_tuples(
        landing.treatments,
        "id",
        "atc5_code",
        "diagnosis_code",
        "indication_code",
        "reason_in_notes",
    ) == [("kept", "J01", "Pneu", "CAI", 'a|"b"\nc')]
    assert not any(
        "General Hospital" in path.read_text()
        for path in Path(tmp_path).rglob("part-*.csv")
    )


def test_extracts_patients_and_treatments_from_edge_case_tables(
    spark, source, awkward_folder, as_if_skewed
):
    tables = Tables(spark, awkward_folder)
    patients = {row["id"]: row for row in read_records(awkward_folder, "outpatients")}
    symptoms = {
        key: list(filter(None, (row["symptom_codes"] or "").split(",")))
        for key, row in patients.items()
    }
    code_ids = {
        (row["list_name"], row["code"]): row["id"]
        for row in read_records(awkward_folder, "code_lists")
    }
    treatments = read_records(awkward_folder, "treatments")
    ids = [
        {
            id_: code_ids.get((name, row[code]))
            for name, (id_, code) in CODED_COLUMNS.items()
        }
        for row in treatments
    ]
    edge_case_source = replace(
        source,
        surveys=tables["surveys"],
        units=tables["unit_registrations"],
        patients=tables["outpatients"].drop("symptom_codes"),
        symptoms=create_df(
            spark,
            source.symptoms.schema,
            [(key, code) for key in symptoms for code in symptoms[key]],
        ),
        treatments=create_df(
            spark,
            source.treatments.schema,
            [row | row_ids for row, row_ids in zip(treatments, ids)],
        ),
        code_lists=tables["code_lists"],
    )

    unit_ids = {row["id"] for row in run_duckdb_query(awkward_folder, EXTRACT_UNITS)}
    cohort_ids = {
        key for key, row in patients.items() if row["unit_registration_id"] in unit_ids
    }
    expected_patients = [
        patients[key] | {"symptom_codes": ",".join(sorted(symptoms[key]))}
        for key in cohort_ids
        if symptoms[key]
    ]
    valid_treatments = [
        row for row, row_ids in zip(treatments, ids) if None not in row_ids.values()
    ]
    expected_treatments = [
        row for row in valid_treatments if row["outpatient_id"] in cohort_ids
    ]
    landing = extract_cohort(edge_case_source)
    assert len(expected_patients) > 5 and len(expected_treatments) > 5
    assert_same_rows(landing.patients, expected_patients)
    assert_same_rows(
        landing.treatments,
        [
            {name: row[name] for name in landing.treatments.columns}
            for row in expected_treatments
        ],
    )


def test_export_overwrites_previous_output(spark, source, tmp_path):
    export_landing_zone(source, str(tmp_path))
    counts = dict(
        collect_sorted_tuples(
            export_landing_zone(source, str(tmp_path), inquiries=[37])
        )
    )
    assert (counts["Surveys"], counts["Outpatient_Treatments"]) == (1, 0)
    assert read_landing(spark, str(tmp_path)).treatments.isEmpty()


def test_export_from_cli(spark, source, tmp_path):
    for table in fields(source):
        getattr(source, table.name).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    main(
        [
            "export-landing",
            "--source",
            str(tmp_path),
            "--landing",
            str(tmp_path / "landing"),
            "--inquiries",
            "30",
        ]
    )
    assert collect_sorted_tuples(
        read_landing(spark, str(tmp_path / "landing")).surveys
    ) == [(1, 30, 7)]


def test_locate_institutions_joins_three_region_levels(spark):
    def make_regions(parent_column, *codes):
        return create_df(
            spark,
            f"code string, {parent_column} string",
            [(code, code[:-1]) for code in codes],
        )

    result = geography.locate_institutions(
        create_df(
            spark,
            "id long, name string, nuts_level3_code string, institution_subtype int",
            [
                (1, "A", "BE211", 5),
                (2, "B", "BE999", 5),
                (3, "C", "BE211", 6),
                (4, "D", None, 5),
                (5, "E", "XX111", 5),
            ],
        ),
        level3=make_regions("nuts_level2_code", "BE211", "BE999", "XX111"),
        level2=make_regions("nuts_level1_code", "BE21", "XX11"),
        level1=make_regions("country_code", "BE2", "XX1"),
        countries=create_df(spark, "iso string", [("BE",)]),
        continents=create_df(
            spark, "iso2 string, sub_region_code string", [("BE", "155"), ("XX", "155")]
        ),
        subtypes=create_df(spark, "id int, code string", [(5, "PRIMARY")]),
    )
    assert collect_sorted_tuples(result) == [(1, "A", "BE", "155", "PRIMARY")]


def test_countries_and_sub_regions_are_resolved_from_continent_table(spark):
    continents = create_df(
        spark,
        "m49_code int, sub_region_code string, sub_region_name string",
        [
            (56, "155", "Western Europe"),
            (56, "155", "Western Europe"),
            (10, None, "Polar"),
        ],
    )
    country_rows = [("BE", "Belgium", 56), ("AQ", "Antarctica", 10)]
    countries = create_df(spark, "iso string, name string, continent int", country_rows)
    assert collect_sorted_tuples(geography.locate_countries(countries, continents)) == [
        ("BE", "Belgium", "155")
    ]
    assert collect_sorted_tuples(geography.get_distinct_sub_regions(continents)) == [
        ("155", "Western Europe")
    ]
