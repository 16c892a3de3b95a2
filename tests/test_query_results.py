"""Tests comparing each exact query with an independent reference implementation in DuckDB SQL or brute-force Python."""

import pytest

from stewardlake.assistant import queries as assistant
from stewardlake.assistant import sql as assistant_sql
from stewardlake.audits import queries as audits
from stewardlake.audits import sql as audits_sql
from stewardlake.cohort import queries as cohort
from stewardlake.cohort import sql as cohort_sql
from stewardlake.corpus import queries as corpus
from stewardlake.corpus import sql as corpus_sql
from stewardlake.reports import queries as reports
from stewardlake.reports import sql as reports_sql
from stewardlake.site import queries as site
from stewardlake.warehouse import queries as warehouse
from stewardlake.warehouse import sql as warehouse_sql
from tests import brute_force
from tests.support import assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    cohort.extract_surveys: cohort_sql.EXTRACT_SURVEYS,
    cohort.extract_institutions: cohort_sql.EXTRACT_INSTITUTIONS,
    cohort.extract_units: cohort_sql.EXTRACT_UNITS,
    warehouse.parse_survey_dates: warehouse_sql.PARSE_SURVEY_DATES,
    warehouse.dim_patient: warehouse_sql.DIM_PATIENT,
    warehouse.dim_geographic: warehouse_sql.DIM_GEOGRAPHIC,
    warehouse.dim_survey: warehouse_sql.DIM_SURVEY,
    warehouse.dim_department: warehouse_sql.DIM_DEPARTMENT,
    warehouse.resolve_patient_keys: warehouse_sql.RESOLVE_PATIENT_KEYS,
    warehouse.fact_treatments: warehouse_sql.FACT_TREATMENTS,
    warehouse.scan_warehouse_table: warehouse_sql.SCAN_WAREHOUSE_TABLE,
    warehouse.treatment_cube: warehouse_sql.TREATMENT_CUBE,
    warehouse.warehouse_quarantine: warehouse_sql.WAREHOUSE_QUARANTINE,
    warehouse.flat_treatment_documents: warehouse_sql.FLAT_TREATMENT_DOCUMENTS,
    warehouse.run_warehouse_sql: warehouse_sql.RUN_WAREHOUSE_SQL,
    warehouse.replica_change_feed: warehouse_sql.REPLICA_CHANGE_FEED,
    warehouse.export_columnar_json: warehouse_sql.EXPORT_COLUMNAR_JSON,
    reports.drug_class_frequency: reports_sql.DRUG_CLASS_FREQUENCY,
    reports.prescription_type_frequency: reports_sql.PRESCRIPTION_TYPE_FREQUENCY,
    reports.gender_frequency: reports_sql.GENDER_FREQUENCY,
    reports.duration_box_stats: reports_sql.DURATION_BOX_STATS,
    reports.duration_outliers: reports_sql.DURATION_OUTLIERS,
    reports.weight_histogram: reports_sql.WEIGHT_HISTOGRAM,
    reports.describe_measures: reports_sql.DESCRIBE_MEASURES,
    reports.patient_research_table: reports_sql.PATIENT_RESEARCH_TABLE,
    reports.prescribing_prevalence: reports_sql.PRESCRIBING_PREVALENCE,
    reports.prevalence_trend: reports_sql.PREVALENCE_TREND,
    reports.symptom_prescribing_rates: reports_sql.SYMPTOM_PRESCRIBING_RATES,
    reports.guideline_compliance: reports_sql.GUIDELINE_COMPLIANCE,
    reports.institution_drug_mix: reports_sql.INSTITUTION_DRUG_MIX,
    reports.top_drugs_per_diagnosis: reports_sql.TOP_DRUGS_PER_DIAGNOSIS,
    reports.co_prescription_pairs: reports_sql.CO_PRESCRIPTION_PAIRS,
    reports.weight_dose_correlation: reports_sql.WEIGHT_DOSE_CORRELATION,
    reports.dose_outliers: reports_sql.DOSE_OUTLIERS,
    audits.warehouse_type_violations: audits_sql.WAREHOUSE_TYPE_VIOLATIONS,
    audits.audit_landing_links: audits_sql.AUDIT_LANDING_LINKS,
    audits.audit_unknown_codes: audits_sql.AUDIT_UNKNOWN_CODES,
    audits.audit_sub_regions: audits_sql.AUDIT_SUB_REGIONS,
    audits.profile_landing_columns: audits_sql.PROFILE_LANDING_COLUMNS,
    audits.export_delays: audits_sql.EXPORT_DELAYS,
    audits.disclosure_risk: audits_sql.DISCLOSURE_RISK,
    corpus.validate_document_files: corpus_sql.VALIDATE_DOCUMENT_FILES,
    corpus.upsert_catalog: corpus_sql.UPSERT_CATALOG,
    corpus.delete_documents: corpus_sql.DELETE_DOCUMENTS,
    corpus.list_documents: corpus_sql.LIST_DOCUMENTS,
    corpus.get_documents: corpus_sql.GET_DOCUMENTS,
    corpus.apply_document_requests: corpus_sql.APPLY_DOCUMENT_REQUESTS,
    corpus.audit_corpus: corpus_sql.AUDIT_CORPUS,
    assistant.validate_questions: assistant_sql.VALIDATE_QUESTIONS,
    assistant.similarity_top_k: assistant_sql.SIMILARITY_TOP_K,
    assistant.retrieve_with_fallback: assistant_sql.RETRIEVE_WITH_FALLBACK,
    assistant.score_confidence: assistant_sql.SCORE_CONFIDENCE,
    assistant.assemble_prompts: assistant_sql.ASSEMBLE_PROMPTS,
    assistant.generate_answers: assistant_sql.GENERATE_ANSWERS,
    assistant.answer_questions: assistant_sql.ANSWER_QUESTIONS,
    assistant.document_citations: assistant_sql.DOCUMENT_CITATIONS,
    assistant.flag_uncertain_answers: assistant_sql.FLAG_UNCERTAIN_ANSWERS,
    assistant.extract_sql: assistant_sql.EXTRACT_SQL,
}

BRUTE_FORCE_REFERENCES = {
    corpus.extract_document_text: brute_force.extract_document_text,
    corpus.chunk_documents: brute_force.chunk_documents,
    corpus.upsert_vectors: brute_force.upsert_vectors,
    corpus.ingest_documents: brute_force.ingest_documents,
    corpus.update_documents: brute_force.update_documents,
    site.page_links: brute_force.page_links,
    site.page_text: brute_force.page_text,
    site.pages_to_documents: brute_force.pages_to_documents,
    site.reachable_pages: brute_force.reachable_pages,
    site.broken_links: brute_force.broken_links,
}

SIZE_DEPENDENT_QUERIES = [
    warehouse.fact_treatments,
    warehouse.export_columnar_json,
    reports.drug_class_frequency,
    reports.duration_box_stats,
    reports.describe_measures,
    reports.prevalence_trend,
    reports.weight_dose_correlation,
    corpus.list_documents,
    corpus.apply_document_requests,
    site.reachable_pages,
]

SALTED_QUERIES = [
    cohort.extract_units,
    warehouse.fact_treatments,
    warehouse.flat_treatment_documents,
    warehouse.resolve_patient_keys,
    reports.patient_research_table,
    reports.guideline_compliance,
    reports.dose_outliers,
    corpus.get_documents,
    corpus.update_documents,
    assistant.answer_questions,
]

NEVER_EMPTY_QUERIES = [
    reports.weight_histogram,
    reports.describe_measures,
    audits.audit_landing_links,
    audits.profile_landing_columns,
]


def name_of(query):
    return query.__name__


def assert_matches_reference(spark, query, folder):
    expected = (
        run_duckdb_query(folder, REFERENCE_SQL[query])
        if query in REFERENCE_SQL
        else BRUTE_FORCE_REFERENCES[query](folder)
    )
    assert_same_rows(query(spark, folder), expected)
    return expected


@pytest.mark.parametrize("folder", ["awkward_folder", "sample_folder"])
@pytest.mark.parametrize(
    "query", [*REFERENCE_SQL, *BRUTE_FORCE_REFERENCES], ids=name_of
)
def test_matches_reference(spark, request, query, folder):
    assert assert_matches_reference(
        spark, query, request.getfixturevalue(folder)
    ), "the input does not exercise the query"


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES, ids=name_of)
def test_matches_reference_with_large_input_plan(
    spark, as_if_large, awkward_folder, query
):
    assert_matches_reference(spark, query, awkward_folder)


@pytest.mark.parametrize("query", SALTED_QUERIES, ids=name_of)
def test_matches_reference_with_all_duplicate_keys_salted(
    spark, as_if_skewed, awkward_folder, query
):
    assert_matches_reference(spark, query, awkward_folder)


@pytest.mark.parametrize(
    "query",
    [
        *NEVER_EMPTY_QUERIES,
        warehouse.dim_patient,
        corpus.ingest_documents,
        site.reachable_pages,
        assistant.answer_questions,
    ],
    ids=name_of,
)
def test_matches_reference_on_empty_tables(spark, empty_folder, query):
    assert bool(assert_matches_reference(spark, query, empty_folder)) == (
        query in NEVER_EMPTY_QUERIES
    )
