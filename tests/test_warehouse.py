"""Test star schema loads, document offloading, delivery merges and ad-hoc SQL."""

import gzip
import json
from datetime import datetime
from unittest import mock

import pytest

from stewardlake.sources.jdbc import Database
from stewardlake.sources.landing import Landing
from stewardlake.sources.tables import Tables
from stewardlake.warehouse import sql
from stewardlake.warehouse.adhoc import InvalidStatementError, run_sql
from stewardlake.warehouse.changes import CURRENT_TREATMENTS, merge_deliveries
from stewardlake.warehouse.documents import offload_documents, open_collection
from stewardlake.warehouse.loading import SchemaViolationError, Warehouse
from stewardlake.warehouse.schema import FACT, QUARANTINE, STAR
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    run_duckdb_query,
    stopping_before_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables(spark, awkward_folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def patients(spark, *genders):
    df = create_df(
        spark, "outpatients", [{"id": "p", "gender": gender} for gender in genders]
    )
    return df.withColumnRenamed("id", "patient_id")


def test_refresh_overwrites_previous_load(warehouse, tables):
    for _ in range(2):
        warehouse.refresh(Landing.from_tables(tables), tables["code_lists"])
    expected_report = []
    for name in STAR:
        loaded_rows = run_duckdb_query(tables.folder, sql.LOADED_ROWS[name])
        assert_same_rows(warehouse.read(name), loaded_rows)
        staged_rows = run_duckdb_query(tables.folder, sql.STAGED_ROWS[name])
        expected_report.append(
            (name, len(loaded_rows), len(staged_rows) - len(loaded_rows))
        )
    assert collect_sorted_tuples(warehouse.load_report()) == sorted(expected_report)
    analysis_types = dict(warehouse.read_for_analysis(FACT).dtypes)
    assert (analysis_types["patient_weight"], analysis_types["daily_doses"]) == (
        "float",
        "int",
    )


def test_quarantine_keeps_full_rows_from_latest_load_per_table(spark, warehouse):
    warehouse.load({"dim_patient": patients(spark, "old" * 7)})
    warehouse.load(
        {
            "dim_survey": create_df(
                spark,
                "survey_id long, year int, period_seq_number int",
                [(1, 10_000, 1)],
            )
        }
    )
    warehouse.load({"dim_patient": patients(spark, "MALE", "new" * 7)})
    assert [
        (table, reason, json.loads(row))
        for table, reason, row in collect_sorted_tuples(warehouse.read(QUARANTINE))
    ] == [
        ("dim_patient", "gender: too_long", {"patient_id": "p", "gender": "new" * 7}),
        (
            "dim_survey",
            "year: overflow",
            {"survey_id": 1, "year": 10_000, "period_seq_number": 1},
        ),
    ]


def test_failed_strict_or_interrupted_load_preserves_existing_rows(spark, warehouse):
    warehouse.load({"dim_patient": patients(spark, "MALE")}, strict=True)
    with pytest.raises(SchemaViolationError, match="gender: too_long"):
        warehouse.load(
            {"dim_patient": patients(spark, "FEMALE", "g" * 21)}, strict=True
        )
    with stopping_before_commit(lambda path: True), pytest.raises(Stopped):
        warehouse.load({"dim_patient": patients(spark, "FEMALE")})
    assert collect_sorted_tuples(warehouse.read("dim_patient"), "gender") == [("MALE",)]
    warehouse.create_tables(recreate=True)
    assert warehouse.read("dim_patient").isEmpty()


def test_load_rejects_tables_outside_star_schema(spark, warehouse):
    with pytest.raises(KeyError, match="dim_doctor"):
        warehouse.load({"dim_doctor": patients(spark, "MALE")})


def test_copy_to_database_writes_dimensions_before_fact_table(spark, warehouse):
    warehouse.load({"dim_patient": patients(spark, "MALE")})
    database = mock.create_autospec(Database, instance=True)
    warehouse.copy_to(database)
    written_tables = dict(call.args for call in database.replace_rows.call_args_list)
    assert written_tables.keys() == STAR.keys() and list(written_tables)[-1] == FACT
    assert collect_sorted_tuples(written_tables["dim_patient"], "gender") == [("MALE",)]


def test_documents_are_appended_by_default_and_keep_null_fields(
    spark, tables, tmp_path
):
    landing = Landing.from_tables(tables)
    collection = open_collection(spark, str(tmp_path))
    expected = run_duckdb_query(tables.folder, sql.FLAT_TREATMENT_DOCUMENTS)
    offload_documents(landing, collection)
    assert_same_rows(offload_documents(landing, collection), expected * 2)
    assert_same_rows(offload_documents(landing, collection, replace_all=True), expected)
    files = tmp_path.rglob("part-*.json.gz")
    lines = [
        line
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert {len(json.loads(line)) for line in lines} == {31}


@pytest.fixture
def deliveries(spark):
    def make_row(treatment_id, day, dose_unit):
        return {
            "id": treatment_id,
            "exported_at": datetime(2026, 1, day),
            "dose_unit": dose_unit,
        }

    return {
        "first": create_df(
            spark,
            "treatments",
            [make_row("a", 1, "mg"), make_row("a", 1, "mg"), make_row("b", 1, "g")],
        ),
        "second": create_df(
            spark,
            "treatments",
            [make_row("a", 3, None), make_row("a", 2, "IU"), make_row("b", 1, "g")],
        ),
    }


EXPECTED_MERGED_ROWS = [
    ("a", None, datetime(2026, 1, 3), datetime(2026, 1, 1)),
    ("b", "g", *[datetime(2026, 1, 1)] * 2),
]


def test_merge_is_order_independent_and_idempotent(store, deliveries):
    duplicate_delivery = {"resent": deliveries["first"]}
    merged_df = merge_deliveries(
        store, dict(reversed(deliveries.items())) | duplicate_delivery
    )
    assert (
        collect_sorted_tuples(
            merged_df, "id", "dose_unit", "exported_at", "first_exported_at"
        )
        == EXPECTED_MERGED_ROWS
    )
    assert store.read_last_written(CURRENT_TREATMENTS).isEmpty()


def test_interrupted_merge_resumes_with_pending_deliveries(store, deliveries):
    with stopping_before_commit(lambda path: path.endswith("3.json")), pytest.raises(
        Stopped
    ):
        merge_deliveries(store, deliveries)
    assert collect_sorted_tuples(store.read(CURRENT_TREATMENTS), "id", "dose_unit") == [
        ("a", "mg"),
        ("b", "g"),
    ]
    merged_df = merge_deliveries(store, deliveries)
    assert (
        collect_sorted_tuples(
            merged_df, "id", "dose_unit", "exported_at", "first_exported_at"
        )
        == EXPECTED_MERGED_ROWS
    )
    assert store.version == 3


def test_parameter_binding_prevents_sql_injection(spark):
    tables = {"dim_patient": patients(spark, "MALE", "FEMALE")}
    statement = "SELECT count(*) FROM dim_patient WHERE gender = :gender"
    assert collect_sorted_tuples(
        run_sql(spark, tables, statement, {"gender": "MALE"})
    ) == [(1,)]
    assert collect_sorted_tuples(
        run_sql(spark, tables, statement, {"gender": "x' OR 'a' = 'a"})
    ) == [(0,)]


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT * FROM no_such_table", "SELECT :unbound"]
)
def test_invalid_statement_raises_error(spark, statement):
    with pytest.raises(InvalidStatementError):
        run_sql(spark, {}, statement)
