"""Tests for the replica, report publishing, file loads and the daily run."""

import csv
import io
import json
from datetime import date

import pytest

from stewardlake.plans import daily, file_loads
from stewardlake.plans.daily import OutputFolders, run_daily_offload
from stewardlake.plans.partner_marts import deliver_partner_marts, partner_folder
from stewardlake.plans.publishing import REPORTS, DailyReports
from stewardlake.plans.replica import Replica, control_totals, preview_keys
from stewardlake.sources.formats import COMMA_DELIMITED, TEXT_LINES
from stewardlake.sources.landing import Landing, write_landing
from stewardlake.sources.store import Store, append
from stewardlake.sources.tables import Tables
from stewardlake.warehouse.documents import treatment_documents
from stewardlake.warehouse.loading import SchemaViolationError, Warehouse
from stewardlake.warehouse.schema import FACT
from stewardlake.warehouse.star import fact_treatments
from tests.support import (
    Stopped,
    assert_same_rows,
    get_executed_plan,
    create_df,
    records,
    stopping_before_commit,
    collect_sorted_tuples,
)

NEW_YEAR = date(2027, 1, 1)


def read_csv_records(folder):
    """Read the rows of all CSV files under a folder using the standard library parser."""
    files = (
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in folder.rglob("*.csv")
    )
    return [row for file in files for row in csv.DictReader(file)]


@pytest.fixture(scope="module")
def tables(spark, awkward_folder):
    return Tables(spark, awkward_folder)


@pytest.fixture(scope="module")
def warehouse(spark, tables, tmp_path_factory):
    loaded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    loaded_warehouse.refresh(Landing.from_tables(tables), tables["code_lists"])
    return loaded_warehouse


@pytest.fixture
def empty_warehouse(spark, tmp_path):
    new_warehouse = Warehouse(spark, str(tmp_path / "empty"))
    new_warehouse.create_tables()
    return new_warehouse


def test_replica_control_totals_match_warehouse(spark, warehouse, tmp_path):
    replica = Replica(spark, str(tmp_path))
    for _ in range(2):
        replica.copy_from(warehouse)
    assert replica.read_all()[FACT].count() == 2 * warehouse.read(FACT).count()
    replica.copy_from(warehouse, replace_all=True)
    assert_same_rows(
        control_totals(replica.read_all()), control_totals(warehouse.read_all())
    )
    assert dict(replica.read_all()["dim_survey"].dtypes)["year"] == "bigint"


def test_control_totals(spark):
    df = create_df(
        spark,
        "name string, flag boolean, amount long",
        [("é💊", True, 2**62), (None, False, 2**62)],
    )
    assert collect_sorted_tuples(control_totals({"t": df})) == [
        ("t", "amount", 2, 0, 2**63),
        ("t", "flag", 2, 0, 1),
        ("t", "name", 2, 1, 2),
    ]


def test_fractional_key_aborts_replica_copy(spark, empty_warehouse, tmp_path):
    replica = Replica(spark, str(tmp_path / "replica"))
    coercible_df = create_df(
        spark, "survey_id string, geographic_id string", [("3.0", "None")]
    )
    empty_warehouse.store.commit(append(FACT, coercible_df))
    replica.copy_from(empty_warehouse)
    empty_warehouse.store.commit(
        append(FACT, create_df(spark, "survey_id string", [("3.5",)]))
    )
    with pytest.raises(Exception, match="Not a 64-bit whole number"):
        replica.copy_from(empty_warehouse)
    assert collect_sorted_tuples(
        replica.read_all()[FACT], "survey_id", "geographic_id"
    ) == [("3", None)]


def test_preview_contains_first_rows_of_each_table(spark, warehouse, tmp_path):
    preview = Replica(spark, str(tmp_path))
    preview.copy_from(warehouse, max_rows=7)
    expected = [
        (table_name, position, str(key))
        for table_name, df in warehouse.read_all().items()
        for position, (key,) in enumerate(
            collect_sorted_tuples(df, df.columns[0])[:7], start=1
        )
    ]
    assert collect_sorted_tuples(preview_keys(preview)) == sorted(expected)


def test_republishing_overwrites_only_the_same_date(
    spark, warehouse, empty_warehouse, tmp_path
):
    day1_reports, day2_reports = (
        DailyReports(spark, str(tmp_path / "reports"), date(2027, 1, day))
        for day in (1, 2)
    )
    for reports in (day1_reports, day2_reports):
        reports.publish(warehouse)
    day2_reports.deliver(str(tmp_path / "handover"))
    day2_reports.publish(empty_warehouse)
    day2_reports.deliver(str(tmp_path / "handover"))

    gender_counts = collect_sorted_tuples(
        warehouse.read("dim_patient").dropna(subset="gender").groupBy("gender").count()
    )
    frequency_filter = "report = 'gender_frequency' AND field = 'frequency'"
    assert (
        collect_sorted_tuples(
            day1_reports.figures().filter(frequency_filter), "item", "value"
        )
        == gender_counts
    )
    assert day2_reports.figures().filter(frequency_filter).isEmpty()

    def read_gender_counts(folder):
        return sorted(
            (row["gender"], int(row["frequency"]))
            for row in read_csv_records(folder / "gender_frequency")
        )

    assert read_gender_counts(tmp_path / "reports" / "20270101") == gender_counts
    for folder in (tmp_path / "reports", tmp_path / "handover"):
        assert (
            read_gender_counts(folder / "20270102") == []
            and len(read_csv_records(folder / "20270102" / "weight_histogram")) == 10
        )
        assert [path.name for path in folder.glob("20270102*")] == ["20270102"]


def test_single_delivery_writes_star_schema_and_reports_per_partner(
    spark, warehouse, tmp_path
):
    facts = records(warehouse.read(FACT))
    iso_by_geographic_id = {
        str(key): iso
        for key, iso, *_ in collect_sorted_tuples(warehouse.read("dim_geographic"))
    }
    geographic_id = next(row["geographic_id"] for row in facts if row["geographic_id"])
    partner_countries = [
        ("_a/b c", iso_by_geographic_id[geographic_id]),
        ("idle", "nowhere"),
        *(("all", iso) for iso in iso_by_geographic_id.values()),
    ]
    (tmp_path / "partners" / "former partner").mkdir(parents=True)
    counts = deliver_partner_marts(
        warehouse,
        create_df(spark, "partner string, country_iso string", partner_countries),
        str(tmp_path),
    )

    counts = {
        (partner, dataset): count
        for partner, dataset, count in collect_sorted_tuples(counts)
    }
    folders = {
        partner: tmp_path / "partners" / partner_folder(partner)
        for partner, _ in partner_countries
    }
    assert (
        set((tmp_path / "partners").glob("*/")) == set(folders.values())
        and len(counts) == 3 * 13
    )
    assert counts == {
        (partner, dataset): len(read_csv_records(folders[partner] / dataset))
        for partner, dataset in counts
    }
    assert counts["all", FACT] == sum(bool(row["geographic_id"]) for row in facts)
    assert [
        counts["idle", name] for name in (FACT, "weight_histogram", "describe_measures")
    ] == [0, 10, 8]
    assert {
        len(row["institution_name"])
        for row in read_csv_records(folders["all"] / "dim_department")
    } <= {0, 8}

    partner_facts_df = warehouse.read_for_analysis(FACT).filter(
        f"geographic_id = '{geographic_id}'"
    )
    patient_ids_df = partner_facts_df.selectExpr("outpatient_id AS patient_id")
    partner_tables = {
        FACT: partner_facts_df,
        "dim_patient": warehouse.read("dim_patient").join(
            patient_ids_df, "patient_id", "left_semi"
        ),
    }
    for name, (table, build_report) in REPORTS.items():
        expected_df = build_report(partner_tables[table])
        delivered_df = COMMA_DELIMITED.read(
            spark, [str(folders["_a/b c"] / name)], expected_df.schema
        )
        assert_same_rows(delivered_df.fillna(""), expected_df)


def test_clamped_csv_load_preserves_existing_rows(spark, store, tmp_path):
    (tmp_path / "in.csv").write_text(
        'amount,name,id\n1499," A, ""B""\n",1\n,NULL,2\n1501,C,3\n'
    )
    store.commit(
        append(
            "pay",
            create_df(
                spark, "name string, amount int, id string", [("earlier", 7, "0")]
            ),
        )
    )
    document_store = Store(spark, str(tmp_path / "documents"), TEXT_LINES)
    result_df = file_loads.load_clamped_csv(
        str(tmp_path / "in.csv"), store, "pay", document_store
    )
    expected = [
        ("0", "earlier", 7),
        ("1", ' A, "B"\n', 1500),
        ("2", None, None),
        ("3", "C", 1501),
    ]
    assert collect_sorted_tuples(result_df, "id", "name", "amount") == expected
    assert json.loads(document_store.read("pay").first().document)["amount"] == {
        "0": 1500,
        "1": None,
        "2": 1501,
    }


def test_json_load_creates_table_then_appends(store, tmp_path):
    (tmp_path / "1.json").write_text(
        '{"id": 1, "day": "2026-01-01"}\n{"id": 2, "code": "007"}\n'
    )
    (tmp_path / "2.json").write_text('{"id": 3}\n')
    first_load, second_load = (
        file_loads.load_json_inferred(str(tmp_path / f"{n}.json"), store, "t")
        for n in (1, 2)
    )
    assert (first_load.loaded_rows, second_load.loaded_rows) == (2, 1)
    assert dict(second_load.table.dtypes) == {
        "id": "bigint",
        "day": "string",
        "code": "string",
    }
    assert collect_sorted_tuples(second_load.table, "id", "day", "code") == [
        (1, "2026-01-01", None),
        (2, None, "007"),
        (3, None, None),
    ]


def test_json_load_evolves_schema_and_rejects_incompatible_values(store, tmp_path):
    def load_json_line(line):
        path = tmp_path / f"{abs(hash(line))}.json"
        path.write_text(line)
        return file_loads.load_json_inferred(str(path), store, "t").table

    load_json_line('{"dose": 1, "ward": {"beds": 2}}')
    load_json_line('{"dose": 2.75, "unit": "g"}')
    result_df = load_json_line('{"dose": null, "ward": {"area": "x"}}')
    for line, expected_error in (
        ('{"dose": "high"}', "cannot take string"),
        ('{"dose": 9007199254740993}', "cannot hold"),
    ):
        with pytest.raises(Exception, match=expected_error):
            load_json_line(line)
    expected = [(None, None, None, "x"), (1.0, None, 2, None), (2.75, "g", None, None)]
    assert (
        collect_sorted_tuples(result_df, "dose", "unit", "ward.beds", "ward.area")
        == expected
        and store.read("t").count() == 3
    )


class TestDailyRun:
    @pytest.fixture(scope="class")
    @classmethod
    def run(cls, spark, tables, tmp_path_factory):
        landing_path = str(tmp_path_factory.mktemp("landing"))
        write_landing(Landing.from_tables(tables), landing_path)

        def run_offload(output_root, **options):
            outputs = OutputFolders.under(str(output_root))
            return records(
                run_daily_offload(
                    spark,
                    landing_path,
                    tables["code_lists"],
                    outputs,
                    NEW_YEAR,
                    **options,
                )
            )

        return run_offload

    @pytest.fixture(scope="class")
    @classmethod
    def unbroken(cls, run, tmp_path_factory):
        return run(tmp_path_factory.mktemp("unbroken"))

    def test_writes_all_datasets(self, unbroken):
        counts = {
            stage: {} for stage in ("warehouse", "documents", "replica", "reports")
        }
        for row in unbroken:
            counts[row["stage"]][row["dataset"]] = row["row_count"]
        assert (
            counts["replica"] == counts["warehouse"]
            and counts["reports"].keys() == REPORTS.keys()
        )
        assert len(unbroken) == 21 and all(row["row_count"] for row in unbroken)

    def test_rerun_after_stage_failures_is_idempotent(self, run, unbroken, tmp_path):
        for failure_path in (
            "/warehouse/_commits/0000000002",
            "/replica/_commits/0000000002",
        ):
            with stopping_before_commit(
                lambda path: failure_path in path or "/handover/" in path
            ), pytest.raises(Stopped):
                run(tmp_path, retries=0)
            assert (tmp_path / "replica").exists() == ("replica" in failure_path)
        assert_same_rows(run(tmp_path), unbroken)
        assert_same_rows(run(tmp_path), unbroken)
        assert {
            path.name for path in (tmp_path / "handover" / "20270101").iterdir()
        } == REPORTS.keys()

    def test_failed_stage_is_retried_once(self, run, unbroken, tmp_path):
        attempts = []

        def is_first_documents_commit(path):
            attempts.extend([path] if "/documents/" in path else [])
            return attempts == [path]

        with stopping_before_commit(is_first_documents_commit):
            assert_same_rows(run(tmp_path), unbroken)
        assert len(attempts) == 2

    def test_fact_and_documents_reuse_parsed_and_joined_input(
        self, run, tables, tmp_path, monkeypatch
    ):
        plans = []

        def capture_plans(landing, *_, **__):
            plans.append(
                get_executed_plan(fact_treatments(landing, tables["code_lists"]))
            )
            plans.append(get_executed_plan(treatment_documents(landing)))
            raise Stopped

        monkeypatch.setattr(daily, "offload_documents", capture_plans)
        monkeypatch.setattr(Warehouse, "refresh", lambda *_: None)
        with pytest.raises(Stopped):
            run(tmp_path, retries=0)
        assert len(plans) == 2 and not any(
            "from_csv" in plan or "Join [outpatient_id" in plan for plan in plans
        )

    def test_strict_mode_fails_before_writing_replica(self, run, tmp_path):
        with pytest.raises(SchemaViolationError):
            run(tmp_path, strict=True, retries=0)
        assert not (tmp_path / "replica").exists()

    def test_missing_file_fails_before_any_write(self, spark, tables, tmp_path):
        outputs = OutputFolders.under(str(tmp_path))
        with pytest.raises(FileNotFoundError):
            run_daily_offload(
                spark,
                str(tmp_path / "landing"),
                tables["code_lists"],
                outputs,
                NEW_YEAR,
            )
        assert not list(tmp_path.iterdir())
