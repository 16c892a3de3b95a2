"""Tests for the physical plan properties that let queries scale to large, skewed data."""

import re
from statistics import mode

import pytest

from stewardlake.assistant import queries as assistant
from stewardlake.assistant.vector_index import nearest_of_all
from stewardlake.audits import queries as audits
from stewardlake.cohort import queries as cohort
from stewardlake.corpus import queries as corpus
from stewardlake.operators import salting
from stewardlake.reports import queries as reports
from stewardlake.site import queries as site
from stewardlake.sources.tables import Tables
from stewardlake.warehouse import queries as warehouse
from tests.support import get_executed_plan, read_records, write_table


def name_of(query):
    return query.__name__


@pytest.fixture
def plan_of(spark, sample_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return lambda query: get_executed_plan(query(spark, sample_folder))


def parse_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_cohort_filter_is_pushed_down(plan_of):
    plan = plan_of(cohort.extract_units)
    assert re.search(
        r"PushedFilters: .*In\(id_inquiry.*EqualTo\(outpatients_included,1\)", plan
    )


def test_treatment_deduplication_preserves_column_pruning(plan_of):
    plan = plan_of(reports.top_drugs_per_diagnosis)
    assert {
        "id",
        "exported_at",
        "atc5_code",
        "diagnosis_code",
    } in parse_scanned_columns(plan)


@pytest.mark.parametrize(
    "query",
    [
        warehouse.run_warehouse_sql,
        warehouse.treatment_cube,
        reports.prescribing_prevalence,
        reports.co_prescription_pairs,
        audits.audit_sub_regions,
        corpus.apply_document_requests,
    ],
    ids=name_of,
)
def test_relational_queries_avoid_python_udfs_and_cross_joins(plan_of, query):
    assert not re.search(
        "Python|InArrow|CartesianProduct|BroadcastNestedLoopJoin", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [site.page_text, site.page_links, site.broken_links, corpus.chunk_documents],
    ids=name_of,
)
def test_text_queries_evaluate_python_udf_once(plan_of, query):
    assert plan_of(query).count("EvalPython") == 1


def test_search_scans_vectors_once_and_shuffles_only_candidates(plan_of):
    def search(spark, folder):
        tables = Tables(spark, folder)
        searches_df = (
            tables["questions"]
            .selectExpr("question_id", "embedding", "language", "5 AS k")
            .distinct()
        )
        return nearest_of_all(searches_df, tables["chunk_vectors"], max_k=5)

    plan = plan_of(search)
    assert parse_scanned_columns(plan) == [{"chunk_id", "language", "embedding"}]
    assert re.search(r"WindowGroupLimit .*Partial", plan) and "Join" not in plan


def test_search_uses_cogroup_above_broadcast_threshold(plan_of, configure):
    def search(spark, folder):
        tables = Tables(spark, folder)
        searches_df = (
            tables["questions"]
            .selectExpr("question_id", "embedding", "language", "5 AS k")
            .distinct()
        )
        return nearest_of_all(searches_df, tables["chunk_vectors"], max_k=5)

    configure({"spark.sql.autoBroadcastJoinThreshold": 10 * 768 * 4})
    assert "CoGroups" in plan_of(search)


def test_text_lookup_for_few_hits_avoids_embedding_scan_and_sort_merge_join(plan_of):
    plan = plan_of(assistant.retrieve_with_fallback)
    assert (
        not any("embedding" in columns for columns in parse_scanned_columns(plan))
        and "SortMergeJoin" not in plan
    )


def test_treatments_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[id#\d+\].*Partial",
        plan_of(reports.top_drugs_per_diagnosis),
    )


def test_fact_table_is_not_shuffled_by_code_or_country(plan_of, as_if_large):
    plan = plan_of(warehouse.run_warehouse_sql)
    shuffle_keys = set(re.findall(r"hashpartitioning\((?:cast\()*(\w+)#", plan))
    assert "outpatient_id" in shuffle_keys
    assert not shuffle_keys & {
        "diagnosis_code",
        "indication_code",
        "indication_id",
        "country_code",
        "geographic_id",
    }


def test_caller_filter_is_pushed_down_through_salted_joins(
    plan_of, as_if_skewed, sample_folder
):
    code = mode(row["atc5_code"] for row in read_records(sample_folder, "treatments"))
    statement = f"SELECT survey_id FROM fact_treatments WHERE atc5_code = '{code}'"
    plan = plan_of(
        lambda spark, folder: warehouse.run_warehouse_sql(spark, folder, statement)
    )
    assert "_row_share" in plan and re.search(
        rf"PushedFilters: .*EqualTo\(atc5_code,{code}\)", plan
    )


def test_fact_table_is_aggregated_before_survey_join(plan_of, as_if_large):
    _, join_subplan = plan_of(warehouse.run_warehouse_sql).split("Join [survey_id", 1)
    assert join_subplan.index("HashAggregate") < join_subplan.index("Join")


def test_salting_preserves_column_pruning(plan_of, as_if_skewed):
    plan = plan_of(warehouse.resolve_patient_keys)
    assert re.search(
        r"hashpartitioning\(unit_registration_id#\d+, _row_share#\d+, _lookup_share",
        plan,
    )
    assert {"id", "unit_registration_id"} in parse_scanned_columns(plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.weight_histogram,
        reports.prescribing_prevalence,
        reports.symptom_prescribing_rates,
    ],
    ids=name_of,
)
def test_treatments_are_pre_aggregated_per_patient_before_shuffle(plan_of, query):
    assert re.search(
        r"keys=\[outpatient_id#\d+\], functions=\[partial_count", plan_of(query)
    )


@pytest.fixture(scope="module")
def skewed_folder(sample_folder, tmp_path_factory):
    """Write multi-file copies of the sample tables, with half of each child table's rows sharing one foreign key."""
    folder = tmp_path_factory.mktemp("skewed")
    foreign_keys = {
        "treatments": "outpatient_id",
        "outpatients": "unit_registration_id",
        "document_requests": "doc_id",
    }
    other_tables = [
        "unit_registrations",
        "surveys",
        "institutions",
        "countries",
        "code_lists",
        "document_catalog",
    ]
    for table in [*foreign_keys, *other_tables]:
        rows = read_records(sample_folder, table)
        if table == "document_requests":
            # The sample has too few lookups for any document to qualify as a hot key.
            rows = [
                {**row, "request_id": request_id}
                for request_id, row in enumerate(rows * 10)
            ]
        if table in foreign_keys:
            rows = [
                (
                    {**row, foreign_keys[table]: rows[0][foreign_keys[table]]}
                    if n % 2
                    else row
                )
                for n, row in enumerate(rows)
            ]
        for part in range(5):
            write_table(
                folder / f"{table}.parquet" / f"{part}.parquet", table, rows[part::5]
            )
    return str(folder)


parametrize_hot_keys = pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (warehouse.flat_treatment_documents, ["outpatient_id", "unit_registration_id"]),
        (warehouse.resolve_patient_keys, ["unit_registration_id"]),
        (reports.institution_drug_mix, ["outpatient_id", "unit_registration_id"]),
        (corpus.get_documents, ["doc_id"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)


@parametrize_hot_keys
def test_joins_on_hot_keys_are_salted(
    spark, skewed_folder, as_if_large, query, hot_keys
):
    plan = get_executed_plan(query(spark, skewed_folder))
    assert set(hot_keys) <= set(re.findall(r"Join \[(\w+)#\d+, _row_share", plan))


@parametrize_hot_keys
def test_aqe_skew_join_handles_unsalted_keys(
    spark, skewed_folder, as_if_large, configure, monkeypatch, query, hot_keys
):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 0)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
        }
    )
    plan = get_executed_plan(query(spark, skewed_folder))
    assert set(hot_keys) <= set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
