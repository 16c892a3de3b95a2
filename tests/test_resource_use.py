"""Tests that task memory, shuffle volume and write volume are bounded by input size. All data is synthetic."""

import time
import tracemalloc
import weakref
from contextlib import closing
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest

from stewardlake.assistant.replies import Chat
from stewardlake.corpus.embedding import Embedder
from stewardlake.functions.vectors import DIMENSIONS, to_list_array
from stewardlake.llm import jaccard
from stewardlake.operators import centres, nearest
from stewardlake.operators.centres import k_means
from stewardlake.operators.lookups import BucketedLookup
from stewardlake.plans.daily import OutputFolders, run_daily_offload
from stewardlake.plans.replica import Replica
from stewardlake.session import materialize
from stewardlake.site.pages import parse_fetches
from stewardlake.sources.landing import Landing, write_landing
from stewardlake.sources.store import append, delete, upsert
from stewardlake.sources.tables import Tables
from stewardlake.streaming.questions import ESCALATIONS, escalation_stream
from stewardlake.streaming.runtime import read_file_stream
from stewardlake.streaming.treatments import fact_stream
from stewardlake.warehouse.documents import treatment_documents
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import FACT
from stewardlake.warehouse.star import (
    dim_patient,
    fact_treatments,
    materialize_patient_join,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    measured_traffic,
    collect_sorted_tuples,
    write_table,
    write_tables,
)


def generate_random_vectors(count, dimensions=DIMENSIONS):
    return (
        np.random.default_rng(count).normal(size=(count, dimensions)).astype(np.float32)
    )


def make_vector_table(id_column, vectors, **constants):
    num_rows = len(vectors)
    columns = {
        id_column: [f"{n:05d}" for n in range(num_rows)],
        "embedding": to_list_array(vectors, np.arange(num_rows), num_rows),
    }
    return pa.table(
        columns | {name: [value] * num_rows for name, value in constants.items()}
    )


def test_scoring_peak_memory_does_not_grow_with_point_count():
    probes = make_vector_table(
        "probe_id", generate_random_vectors(50), groups=["all"], k=3
    )

    def measure_peak_memory(count):
        points = make_vector_table(
            "point_id", generate_random_vectors(count), groups=["all"]
        )
        tracemalloc.start()
        try:
            assert (
                sum(map(len, nearest._ProbeBlock(probes, DIMENSIONS).best_of([points])))
                == 150
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2000) * 1.2 > measure_peak_memory(12_000)


def test_probe_block_is_not_copied_to_float64():
    vectors = generate_random_vectors(nearest.BLOCK_ROWS)
    probes = make_vector_table("probe_id", vectors, groups=["all"], k=3)
    tracemalloc.start()
    try:
        block = nearest._ProbeBlock(probes, DIMENSIONS)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * vectors.nbytes
    finally:
        tracemalloc.stop()
    assert np.array_equal(block.lengths, np.linalg.norm(vectors.astype(float), axis=1))


def test_large_group_search_is_exact_without_replicating_points_per_block(
    spark, as_if_large
):
    probe_vectors = generate_random_vectors(200, 256)
    point_vectors = generate_random_vectors(2500, 256)
    probes = materialize(
        spark.createDataFrame(
            make_vector_table("probe_id", probe_vectors, groups=["all"], k=1)
        )
    )
    points = materialize(
        spark.createDataFrame(
            make_vector_table("point_id", point_vectors, groups=["all"])
        ).coalesce(2)
    )
    with measured_traffic(spark) as metrics:
        actual = collect_sorted_tuples(
            nearest.nearest(probes, points, 1, 256, block_rows=40),
            "probe_id",
            "point_id",
        )
    nearest_indices = (
        probe_vectors.astype(float)
        @ point_vectors.T
        / np.linalg.norm(point_vectors, axis=1)
    ).argmax(axis=1)
    assert actual == [
        (f"{probe:05d}", f"{point:05d}") for probe, point in enumerate(nearest_indices)
    ]
    assert metrics.shuffled_bytes + metrics.written_bytes < 2 * (
        probe_vectors.nbytes + point_vectors.nbytes
    )


def test_large_question_batch_does_not_replicate_chunks(
    spark, store, tmp_path, as_if_large
):
    question_vectors = generate_random_vectors(1600)
    chunk_vectors = generate_random_vectors(2000)
    question_vectors[10:] = chunk_vectors[10:1600]
    questions = spark.createDataFrame(
        make_vector_table("number", question_vectors, question="Which form?")
    )
    questions.selectExpr(
        "bigint(number) AS question_id", "question", "embedding"
    ).write.parquet(str(tmp_path / "in"))
    chunks = materialize(
        spark.createDataFrame(
            make_vector_table("chunk_id", chunk_vectors, language="en")
        )
    )
    with measured_traffic(spark) as metrics:
        escalation_stream(
            read_file_stream(spark, str(tmp_path / "in"), "questions"), chunks, store
        ).catch_up()
    assert collect_sorted_tuples(store.read(ESCALATIONS), "question_id") == [
        (n,) for n in range(10)
    ]
    assert metrics.shuffled_bytes < 2 * (question_vectors.nbytes + chunk_vectors.nbytes)


def test_micro_batches_reuse_materialized_chunks(spark, store, tmp_path, either_plan):
    chunk_vectors = generate_random_vectors(2000)
    chunks = materialize(
        spark.createDataFrame(
            make_vector_table("chunk_id", chunk_vectors, language="en")
        )
    )
    for batch in range(4):
        question_vectors = {
            2 * batch: chunk_vectors[batch].tolist(),
            2 * batch + 1: (-chunk_vectors[batch]).tolist(),
        }
        rows = [
            {"question_id": n, "question": "Which form?", "embedding": vector}
            for n, vector in question_vectors.items()
        ]
        write_table(tmp_path / "in" / f"{batch}.parquet", "questions", rows)
    stream_df = read_file_stream(
        spark, str(tmp_path / "in"), "questions", files_per_batch=1
    )
    with measured_traffic(spark) as metrics:
        escalation_stream(stream_df, chunks, store).catch_up()
    assert collect_sorted_tuples(store.read(ESCALATIONS), "question_id") == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]
    # Each chunk is stored twice: once in the global group and once in its language group.
    assert metrics.shuffled_bytes + metrics.written_bytes < 2.2 * chunk_vectors.nbytes


def test_stopping_stream_cleans_up_materialized_chunks(
    spark, store, tmp_path, monkeypatch
):
    def list_materialized_paths():
        return list(tmp_path.glob("shared/*"))

    monkeypatch.setattr(nearest, "shared_folder", lambda _: str(tmp_path / "shared"))
    chunks = spark.createDataFrame(
        make_vector_table("chunk_id", generate_random_vectors(5), language="en")
    )
    write_table(
        tmp_path / "in" / "0.parquet",
        "questions",
        [{"question_id": 1, "question": "Which form?"}],
    )
    stream_df = read_file_stream(spark, str(tmp_path / "in"), "questions")
    query = escalation_stream(stream_df, chunks, store).keep_current("1 second")
    try:
        query.processAllAvailable()
        assert len(list_materialized_paths()) == 1
    finally:
        query.stop()
    deadline = time.monotonic() + 30
    while list_materialized_paths() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_materialized_paths()


def test_search_includes_groups_beyond_max_stored_groups(
    spark, monkeypatch, either_plan
):
    monkeypatch.setattr(nearest, "MAX_STORED_GROUPS", 2)
    points = make_vector_table("point_id", generate_random_vectors(90, 8))
    points = spark.createDataFrame(
        points.append_column(
            "groups", [[["all", "a"], ["all", "b"], ["all", "c"]] * 30]
        )
    )
    probes = make_vector_table("probe_id", generate_random_vectors(12, 8), k=3)
    probes = spark.createDataFrame(
        probes.append_column("groups", [[["all"], ["a", "b"], ["c"], ["unknown"]] * 3])
    )
    with closing(nearest.StoredPoints(points)) as stored_points:
        actual = collect_sorted_tuples(nearest.nearest(probes, stored_points, 3, 8))
    assert len(actual) == 27 and actual == collect_sorted_tuples(
        nearest.nearest(probes, points, 3, 8)
    )


@pytest.fixture
def batch_limit(spark, configure):
    """Set a large Arrow batch size limit and return a callable that reads the current limit in bytes."""
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": 64 << 20})
    return spark._jconf.arrowMaxBytesPerBatch


def test_chat_limits_arrow_batch_size(spark, store, batch_limit):
    prompts = materialize(
        spark.range(3).selectExpr(
            "string(id) AS prompt", "array('A passage.') AS passages"
        )
    )
    assert (
        Chat().ask(prompts, "Answer.", store).filter("reply IS NOT NULL").count() == 3
    )
    assert batch_limit() <= 4 << 20


def test_fact_stream_does_not_shuffle_patients_or_rewrite_fact_table(
    spark, store, tmp_path, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": 5000,
        }
    )
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables", outpatients=[{"id": f"p{n}"} for n in range(3000)]
        ),
    )
    for batch in range(2):
        exports = [
            {
                "id": f"t{batch}",
                "outpatient_id": f"p{batch}",
                "exported_at": datetime(2026, 1, 1),
            }
        ]
        write_table(tmp_path / "in" / f"{batch}.parquet", "treatments", exports)
    stream_df = read_file_stream(
        spark, str(tmp_path / "in"), "treatments", files_per_batch=1
    )
    stream = fact_stream(
        stream_df, Landing.from_tables(tables), tables["code_lists"], store
    )
    with measured_traffic(spark) as metrics:
        stream.catch_up()
    assert collect_sorted_tuples(store.read(FACT), "treatment_id") == [("t0",), ("t1",)]
    assert metrics.shuffled_rows < 3000 and not [
        path for path in store.unused_paths() if f"/{FACT}/" in path
    ]


def test_bucketed_lookup_handles_hot_null_and_unmatched_keys(spark, as_if_skewed):
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 1), ("hot", 2), ("cold", 3), (None, 4)],
    )
    batch_df = create_df(
        spark,
        "key string",
        [(key,) for key in ("hot", "hot", "cold", "unknown", None, None)],
    )
    joined_df = BucketedLookup(lookup_df, "key", size=2 << 20).added_to(batch_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        batch_df.join(lookup_df.distinct(), "key", "left")
    )


def test_fact_and_documents_reuse_materialized_join(spark, awkward_folder, as_if_large):
    tables = Tables(spark, awkward_folder)
    landing = Landing.from_tables(tables)
    materialized = materialize_patient_join(landing)
    for build in (
        treatment_documents,
        lambda source: fact_treatments(source, tables["code_lists"]),
    ):
        assert "SortMergeJoin" not in get_executed_plan(build(materialized))
        assert build(materialized).columns == build(landing).columns
    assert_same_rows(treatment_documents(materialized), treatment_documents(landing))


def test_daily_offload_compresses_json_by_default(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "tables", treatments=[{"id": "t"}]))
    write_landing(Landing.from_tables(tables), str(tmp_path / "in"))
    outputs = OutputFolders.under(str(tmp_path / "out"))
    run_daily_offload(
        spark, str(tmp_path / "in"), tables["code_lists"], outputs, date(2026, 1, 1)
    )
    for target in ("documents", "replica"):
        assert {
            path.suffix for path in (tmp_path / "out" / target).rglob("part-*")
        } == {".gz"}


def test_embedder_limits_vectors_in_memory_per_task(spark):
    vector_refs = []

    def fake_model(texts):
        live_count = sum(ref() is not None for ref in vector_refs)
        vectors = [np.float32([1 + live_count]) for _ in texts]
        vector_refs.extend(map(weakref.ref, vectors))
        return vectors

    texts = spark.range(5000, numPartitions=1).selectExpr("string(id) AS text")
    live_counts = collect_sorted_tuples(
        Embedder(fake_model, dimensions=1)
        .embed(texts, "text")
        .selectExpr("embedding[0]")
    )
    assert len(live_counts) == 5000 and live_counts[-1][0] <= 1024


def test_page_parser_limits_arrow_batch_size(spark, batch_limit):
    site = "https://a.example"
    fetch = {
        "fetch_id": 1,
        "base_url": site,
        "url": site,
        "content_type": "text/html",
        "body": b"<p>Hello</p>",
    }
    assert collect_sorted_tuples(
        parse_fetches(create_df(spark, "site_pages", [fetch])), "text"
    ) == [("Hello",)]
    assert batch_limit() <= 4 << 20


def test_replica_avoids_per_row_column_name_overhead(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables", outpatients=[{"id": f"p{n}"} for n in range(2000)]
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    replica = Replica(spark, str(tmp_path / "replica"))
    warehouse.load({"dim_patient": dim_patient(Landing.from_tables(tables))})
    replica.copy_from(warehouse)
    assert_same_rows(replica.read_all()["dim_patient"], warehouse.read("dim_patient"))
    assert (
        0
        < sum(path.stat().st_size for path in (tmp_path / "replica").rglob("part-*"))
        < 2000 * len("patient_id")
    )


def test_k_means_limits_arrow_batch_size(spark, batch_limit):
    vectors = spark.createDataFrame(
        make_vector_table("id", generate_random_vectors(20, 8))
    )
    assert k_means(vectors, 2, 8, max_steps=1, tolerance=1).means.count == 2
    assert batch_limit() <= 4 << 20


def test_ranking_peak_memory_does_not_grow_with_centroid_count():
    vectors = generate_random_vectors(512, 8)

    def measure_peak_memory(count):
        centroids = generate_random_vectors(count, 8)
        tracemalloc.start()
        try:
            _, similarities = centres._find_nearest_centroids(vectors, centroids, 4)
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert np.allclose(similarities, -np.sort(-vectors @ centroids.T)[:, :4])
        return peak_bytes

    assert measure_peak_memory(2048) * 1.2 > measure_peak_memory(centres.MAX_CENTROIDS)


def test_compaction_shuffles_each_row_once(spark, store, as_if_large):
    def make_df(start, end, tag):
        return spark.range(start, end).selectExpr(
            "nullif(id, 0) AS id", f"'{tag}' AS tag"
        )

    delete_keys_df = make_df(3, 7, "").select("id")
    store.commit(
        append("t", make_df(0, 1000, "old")),
        upsert("t", make_df(0, 5, "new"), "id"),
        delete("t", delete_keys_df),
    )
    store.commit(append("t", make_df(6, 8, "again")))
    expected = collect_sorted_tuples(store.read("t"))
    with measured_traffic(spark) as metrics:
        store.compact()
    assert (
        len(store.paths("t")) == 1
        and collect_sorted_tuples(store.read("t")) == expected
    )
    assert metrics.shuffled_rows < 1100


def test_candidate_join_does_not_shuffle_shingle_profiles(spark, as_if_large):
    profiles = jaccard._build_profiles(
        spark.range(500).selectExpr("id", "'word ' || id AS text"),
        jaccard.SimilarityConfig(),
    )
    with measured_traffic(spark) as metrics:
        actual = collect_sorted_tuples(
            spark.range(10)
            .toDF("node")
            .join(profiles, "node")
            .selectExpr("node", "length(content)")
        )
    assert actual == [(node, 8) for node in range(10)] and metrics.shuffled_rows <= 10
