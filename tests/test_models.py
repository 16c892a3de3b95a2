"""Tests for model quality on held-out data and for edge-case inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from stewardlake.assistant.sql import SCORE_CONFIDENCE
from stewardlake.models import queries, subjects
from stewardlake.models.case_mix import observed_to_expected
from stewardlake.models.linear import PositiveAmountModel, ProbabilityModel, tokens
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables
from stewardlake.warehouse.sql import CURRENT_TREATMENTS
from tests.quality import area_under_roc, cluster_quality, read_normalised_embeddings
from tests.support import (
    assert_same_rows,
    create_df,
    records,
    run_duckdb_query,
    collect_sorted_tuples,
)


def split_train_test(result_df):
    pdf = result_df.toArrow().to_pandas()
    return pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


def test_prescribing_model_generalises_to_later_surveys(spark, sample_folder):
    train, test = split_train_test(queries.predict_prescribing(spark, sample_folder))
    assert area_under_roc(test.treated, test.probability) >= 0.72
    assert train.probability.mean() == pytest.approx(train.treated.mean(), abs=0.03)


def test_deviation_model_generalises_to_later_exports(spark, sample_folder):
    _, test = split_train_test(
        queries.predict_guideline_deviation(spark, sample_folder)
    )
    assert area_under_roc(test.deviates, test.probability) >= 0.64


def test_duration_imputation_beats_median_baseline(spark, sample_folder):
    train, test = split_train_test(
        queries.impute_therapy_duration(spark, sample_folder)
    )
    mae = (test.estimated_days - test.recorded_days).abs().mean()
    assert (
        mae <= 0.85 * (train.recorded_days.median() - test.recorded_days).abs().mean()
    )


def build_treatment_label_sql(label_expr, label_col):
    split_expr = f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN year(exported_at) < 2026 THEN 'train' ELSE 'test' END"
    return f"SELECT id AS treatment_id, {label_expr} AS {label_col}, {split_expr} AS data_split FROM ({CURRENT_TREATMENTS})"


LABEL_SQL = {
    queries.predict_prescribing: """
        SELECT DISTINCT p.id AS patient_id, if(s.id_inquiry <= 35, 'train', 'test') AS data_split,
               EXISTS (FROM treatments WHERE outpatient_id = p.id) AS treated
        FROM outpatients p
        LEFT JOIN unit_registrations u ON u.id = unit_registration_id LEFT JOIN surveys s ON s.id = survey_id
    """,
    queries.predict_guideline_deviation: build_treatment_label_sql(
        "CASE lower(drug_according_to_guideline) WHEN 'no' THEN true WHEN 'yes' THEN false END",
        "deviates",
    ),
    queries.impute_therapy_duration: build_treatment_label_sql(
        "if(therapy_intended_duration > 0 AND therapy_intended_duration < 1000, therapy_intended_duration, NULL)",
        "recorded_days",
    ),
}


@pytest.mark.parametrize("query", LABEL_SQL, ids=lambda query: query.__name__)
def test_all_edge_case_rows_are_labelled_split_and_scored(spark, awkward_folder, query):
    result_df = query(spark, awkward_folder)
    prediction_col = result_df.columns[-1]
    assert_same_rows(
        result_df.drop(prediction_col),
        run_duckdb_query(awkward_folder, LABEL_SQL[query]),
    )
    assert all(
        0 < value < (1 if prediction_col == "probability" else 1000)
        for (value,) in collect_sorted_tuples(result_df, prediction_col)
    )


@pytest.fixture
def examples(spark):
    return spark.range(400, numPartitions=1).select(
        "id",
        tokens(ward="id % 2").alias("tokens"),
        expr("id % 2 = 0 AND id % 10 != 0 AS label"),
        expr("if(id < 300, 'train', 'test') AS data_split"),
    )


def test_held_out_labels_affect_metrics_but_not_predictions(spark, store, examples):
    model = ProbabilityModel(store)
    baseline_predictions = collect_sorted_tuples(
        model.fit_and_score(examples), "id", "estimate"
    )
    assert collect_sorted_tuples(
        model.quality(), "train_rows", "test_rows", "value"
    ) == [(300, 100, pytest.approx(11 / 12))]
    flipped_df = examples.withColumn("label", expr("label != (data_split = 'test')"))
    assert (
        collect_sorted_tuples(model.fit_and_score(flipped_df), "id", "estimate")
        == baseline_predictions
    )
    assert model.quality().first().value == pytest.approx(1 / 12)

    reloaded_model = ProbabilityModel(Store(spark, store.folder.path))
    assert (
        collect_sorted_tuples(
            reloaded_model.score(examples.drop("label")), "id", "estimate"
        )
        == baseline_predictions
    )


def test_models_handle_empty_training_set_and_constant_labels(store, examples):
    test_only_df = examples.withColumn("data_split", lit("test"))
    assert set(
        collect_sorted_tuples(
            ProbabilityModel(store).fit_and_score(test_only_df), "estimate"
        )
    ) == {(0.5,)}
    assert set(
        collect_sorted_tuples(
            PositiveAmountModel(store).fit_and_score(test_only_df), "estimate"
        )
    ) == {(None,)}
    for model_cls, label in [
        (ProbabilityModel, False),
        (ProbabilityModel, True),
        (PositiveAmountModel, 7.0),
    ]:
        ((prediction,),) = set(
            collect_sorted_tuples(
                model_cls(store).fit_and_score(
                    examples.withColumn("label", lit(label))
                ),
                "estimate",
            )
        )
        assert prediction == pytest.approx(float(label))


def test_observed_to_expected_ratio(spark):
    rows = [(1, True, 0.5)] * 4 + [(2, False, 0.0), (None, True, 0.5)]
    result_df = observed_to_expected(
        create_df(spark, "institution_id long, label boolean, estimate double", rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 4, 4, 2.0, 2.0, 2.0),
        (2, 1, 0, 0.0, None, None),
    ]


def test_expected_prescribing_total_matches_observed(spark, sample_folder):
    case_mix_df = queries.institution_case_mix(spark, sample_folder)
    treated, expected = np.sum(
        collect_sorted_tuples(case_mix_df, "treated", "expected"), axis=0
    )
    assert expected == pytest.approx(treated, rel=0.05)


@pytest.mark.parametrize(
    ("folder", "max_subjects"), [("sample_folder", 32), ("awkward_folder", 8)]
)
def test_questions_are_assigned_to_nearest_cluster(
    spark, request, folder, max_subjects
):
    folder = request.getfixturevalue(folder)
    assignments = records(queries.cluster_questions(spark, folder, max_subjects))
    mean_similarity, nearest_cluster_fraction = cluster_quality(folder, assignments)
    assert mean_similarity >= 0.70 and nearest_cluster_fraction >= 0.95
    assert {row["cluster_id"] for row in assignments} <= set(range(max_subjects))


def test_new_questions_are_assigned_using_stored_centroids(spark, store, sample_folder):
    questions_df = Tables(spark, sample_folder)["questions"]
    clustered_df = subjects.cluster_questions(questions_df, store)
    scaled_df = questions_df.withColumn(
        "embedding", expr("transform(embedding, x -> float(x * 4))")
    )
    assigned_df = subjects.assign_questions(scaled_df, store)
    assert collect_sorted_tuples(
        assigned_df, "question_id", "cluster_id"
    ) == collect_sorted_tuples(clustered_df, "question_id", "cluster_id")


def test_knowledge_gaps_count_all_escalations_with_embeddings(spark, awkward_folder):
    embeddings = read_normalised_embeddings(awkward_folder, "questions", "question_id")
    scored_questions = [
        row
        for row in run_duckdb_query(awkward_folder, SCORE_CONFIDENCE)
        if row["question_id"] in embeddings
    ]
    gaps = records(queries.knowledge_gaps(spark, awkward_folder, max_subjects=6))
    assert sum(row["questions"] for row in gaps) == len(scored_questions)
    assert (
        sum(row["escalated"] for row in gaps)
        == sum(row["escalate"] for row in scored_questions)
        > 0
    )
    assert all(
        (row["escalated"] > 0) == (row["typical_escalated_question"] is not None)
        for row in gaps
    )
