"""Tests for retrieval, confidence scoring, chat model calls and generated SQL. Questions and replies are synthetic."""

import json
import math

import pytest

from stewardlake.assistant import generated_sql, queries, retrieval
from stewardlake.assistant.answers import (
    FAILED_QUESTIONS,
    NO_ANSWER,
    REFUSED_REASON,
    REJECTED_QUESTIONS,
    answer_questions,
)
from stewardlake.assistant.confidence import (
    INSUFFICIENT_CONTEXT_REASON,
    NO_HITS_REASON,
    with_confidence,
)
from stewardlake.assistant.replies import Chat
from stewardlake.assistant.retrieval import (
    StaleIndexError,
    search,
    search_with_fallback,
)
from stewardlake.assistant.sql import ANSWER_QUESTIONS, EXTRACT_SQL
from stewardlake.assistant.synced_index import SyncedIndex
from stewardlake.assistant.vector_index import VectorIndex
from stewardlake.corpus.embedding import Embedder, hashed_words
from stewardlake.corpus.history import apply_requests
from stewardlake.corpus.queries import open_knowledge_base
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.sql import DIM_PATIENT, FACT_TREATMENTS
from tests.quality import strong_pair_recall
from tests.support import (
    Stopped,
    create_df,
    records,
    run_duckdb_query,
    stopping_before_commit,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("language", "top_k", "scores"),
    [
        ("fr", 3, [0.9, 0.6, 0.5]),
        ("es", 3, [0.2, 0.1, -0.1]),
        ("es", 2, [0.9, 0.5]),
        ("de", 1, [0.9]),
        ("en", 4, [0.9, 0.6, 0.5, 0.4]),
    ],
)
def test_search_falls_back_to_english_below_three_hits(spark, language, top_k, scores):
    cosines = {"fr": [0.6, 0.4], "en": [0.9, 0.5, 0.3], "es": [0.2, 0.1, -0.1]}
    chunks = [
        {
            "chunk_id": f"{code}{cosine}",
            "language": code,
            "embedding": [cosine, math.sqrt(1 - cosine**2)],
        }
        for code in cosines
        for cosine in cosines[code]
    ]
    question = {
        "question_id": 1,
        "language": language,
        "top_k": top_k,
        "embedding": [5.0, 0.0],
    }
    hits = search_with_fallback(
        create_df(spark, "questions", [question]),
        create_df(spark, "chunk_vectors", chunks),
        2,
    )
    assert collect_sorted_tuples(hits.ranked, "hit_rank", "similarity_score") == list(
        enumerate(scores, start=1)
    )


def test_confidence_thresholds(spark):
    scores = create_df(
        spark,
        "best_score double",
        [(0.82,), (0.8199,), (0.72,), (0.615,), (-0.004,), (None,)],
    )
    assert collect_sorted_tuples(with_confidence(scores)) == [
        (None, "low", True, NO_HITS_REASON),
        (-0.004, "low", True, "Best match similarity (0.00) below threshold (0.72)"),
        (0.615, "low", True, "Best match similarity (0.62) below threshold (0.72)"),
        (0.72, "medium", False, None),
        (0.8199, "medium", False, None),
        (0.82, "high", False, None),
    ]


def test_answer_questions_with_custom_models(spark, store):
    def model(prompts):
        if any(prompt.text.endswith("crash") for prompt in prompts):
            raise OverflowError("too long")
        return [
            NO_ANSWER.upper() if prompt.text.endswith("?") else prompt.text
            for prompt in prompts
        ]

    passage = "submit the ward form online"
    chunk = {
        "chunk_id": "c",
        "filename": "guide.md",
        "text": passage,
        "embedding": hashed_words([passage])[0].tolist(),
    }
    cases = [
        (passage, "en"),
        (f"{passage}?", None),
        (passage, "fr"),
        ("Hi", "en"),
        ("please crash", "en"),
    ]
    questions = [
        {"question_id": n, "question": text, "language": code}
        for n, (text, code) in enumerate(cases)
    ]
    chat = Chat(model, refusals=(OverflowError,))
    answers = answer_questions(
        create_df(spark, "questions", questions),
        create_df(spark, "chunk_vectors", [chunk]),
        store,
        chat,
        Embedder(),
    )
    assert collect_sorted_tuples(
        answers, "question_id", "answer", "confidence", "escalation_reason", "language"
    ) == [
        (
            0,
            f"CONTEXT:\n[Source: guide.md, chunk 0]\n{passage}\n\nQUESTION:\n{passage}",
            "high",
            None,
            "en",
        ),
        (1, NO_ANSWER.upper(), "low", INSUFFICIENT_CONTEXT_REASON, "en"),
        (2, NO_ANSWER, "low", INSUFFICIENT_CONTEXT_REASON, "fr"),
        (4, NO_ANSWER, "low", REFUSED_REASON, "en"),
    ]
    assert collect_sorted_tuples(
        store.read(REJECTED_QUESTIONS), "question_id", "reject_reason"
    ) == [(3, "bad_question")]
    assert collect_sorted_tuples(store.read(FAILED_QUESTIONS)) == [
        (4, "OverflowError: too long")
    ]


def test_english_is_searched_only_when_fallback_may_apply(spark, monkeypatch):
    recorded_searches = []
    nearest_of_all = retrieval.nearest_of_all

    def record_searches(searches, *args):
        recorded_searches.extend(
            collect_sorted_tuples(searches, "question_id", "language")
        )
        return nearest_of_all(searches, *args)

    monkeypatch.setattr(retrieval, "nearest_of_all", record_searches)
    vectors = {"fr": [[1, 0]] * 3, "es": [[1, 0], [1, 1], [0, 0]]}
    chunks = [
        {"chunk_id": f"{c}{n}", "language": c, "embedding": v}
        for c in vectors
        for n, v in enumerate(vectors[c])
    ]
    cases = [("fr", 3), ("fr", 2), ("es", 5)]
    questions = [
        {"question_id": n, "language": c, "top_k": k, "embedding": [1, 0]}
        for n, (c, k) in enumerate(cases)
    ]
    search_with_fallback(
        create_df(spark, "questions", questions),
        create_df(spark, "chunk_vectors", chunks),
        2,
    )
    assert recorded_searches == [(0, "fr"), (1, "en"), (1, "fr"), (2, "en"), (2, "es")]


@pytest.fixture
def prompts(spark):
    return spark.range(40).selectExpr(
        "id", "string(id % 20) AS prompt", "array('passage') AS passages"
    )


def test_restart_does_not_resend_committed_prompts(store, prompts, tmp_path):
    prompt_log = tmp_path / "asked.txt"

    def model(batch):
        with prompt_log.open("a") as log_file:
            log_file.writelines(f"{prompt.text}\n" for prompt in batch)
        return [f"{prompt.instructions} {prompt.text}" for prompt in batch]

    chat = Chat(model, prompts_per_commit=10)
    commit = store.commit

    def stop_after_first_commit(*changes):
        commit(*changes)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store, "commit", stop_after_first_commit)
        chat.ask(prompts, "Say", store)
    assert 0 < len(prompt_log.read_text().split()) < 20
    assert collect_sorted_tuples(chat.ask(prompts, "Say", store), "id", "reply") == [
        (n, f"Say {n % 20}") for n in range(40)
    ]
    assert sorted(map(int, prompt_log.read_text().split())) == list(range(20))


def test_cached_replies_are_not_shared_between_models(store, prompts):
    for name in ("old", "new"):
        chat = Chat(lambda batch, reply=name: [reply] * len(batch), name=name)
        assert set(collect_sorted_tuples(chat.ask(prompts, "", store), "reply")) == {
            (name,)
        }


def test_failed_prompts_are_retried_on_rerun(store, prompts):
    with pytest.raises(Exception, match="division by zero"):
        Chat(lambda batch: 1 / 0).ask(prompts, "", store)
    failed = Chat(lambda batch: 1 / 0, refusals=(ZeroDivisionError,)).ask(
        prompts, "", store
    )
    assert set(collect_sorted_tuples(failed, "reply", "error")) == {
        (None, "ZeroDivisionError: division by zero")
    }
    with stopping_before_commit(lambda path: True), pytest.raises(Stopped):
        Chat().ask(prompts, "", store)
    assert set(
        collect_sorted_tuples(Chat().ask(prompts, "", store), "reply", "error")
    ) == {("passage", None)}


@pytest.mark.parametrize("folder", ["awkward_folder", "sample_folder"])
def test_index_meets_recall_threshold_for_high_similarity_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert (
        strong_pair_recall(
            folder, records(queries.approx_similarity_top_k(spark, folder))
        )
        >= 0.9
    )


def test_centroids_trained_on_small_sample_meet_recall_threshold(
    spark, sample_folder, tmp_path
):
    tables = Tables(spark, sample_folder)
    index = VectorIndex(spark, str(tmp_path))
    index.build(tables["chunk_vectors"], training_rows_per_cell=5)
    hits = index.search(tables["questions"].dropDuplicates(["question_id"]))
    assert strong_pair_recall(sample_folder, records(hits)) >= 0.9


def test_stale_index_syncs_with_knowledge_base_or_raises(
    spark, sample_folder, tmp_path
):
    tables = Tables(spark, sample_folder)
    base = open_knowledge_base(tables)
    questions = tables["questions"].dropDuplicates(["question_id"])
    index = SyncedIndex(base, str(tmp_path))
    index.catch_up()
    initial_paths = index.store.paths("cells")
    apply_requests(base, tables["document_requests"])
    with pytest.raises(StaleIndexError):
        search(questions, base.vectors(), index=VectorIndex(spark, str(tmp_path)))
    with stopping_before_commit(lambda path: True), pytest.raises(Stopped):
        index.catch_up()

    exact, indexed = (
        search(questions, base.vectors(), index=search_index).ranked
        for search_index in (None, index)
    )
    assert collect_sorted_tuples(
        indexed, "question_id", "hit_rank"
    ) == collect_sorted_tuples(exact, "question_id", "hit_rank")
    nonzero_vectors = [
        row
        for row in collect_sorted_tuples(base.vectors(), "chunk_id", "embedding")
        if any(row[1])
    ]
    assert (
        collect_sorted_tuples(index.entries(), "chunk_id", "embedding")
        == nonzero_vectors
    )
    assert index.store.paths("cells")[:1] == initial_paths and index.store.version == 2


def test_persisted_index_finds_match_when_probing_one_cell(
    spark, sample_folder, tmp_path
):
    chunks = Tables(spark, sample_folder)["chunk_vectors"]
    VectorIndex(spark, str(tmp_path)).build(chunks)
    question = create_df(
        spark, "questions", [{"question_id": 1, "embedding": chunks.first().embedding}]
    )
    hits = VectorIndex(spark, str(tmp_path), cells_searched=1).search(question, top_k=1)
    assert collect_sorted_tuples(hits, "hit_rank", "similarity_score") == [
        (1, pytest.approx(1))
    ]


def test_index_reflects_inserted_updated_and_deleted_chunks(spark, tmp_path):
    def make_chunks(**embeddings):
        rows = [
            {"chunk_id": name, "doc_id": name[0], "embedding": vector}
            for name, vector in embeddings.items()
        ]
        return create_df(spark, "chunk_vectors", rows)

    index = VectorIndex(spark, str(tmp_path), dimensions=2)
    index.build(make_chunks(a0=[1, 0], a1=[1, 1], b0=[0, 1], b1=[1, 2]))
    index.add(make_chunks(b0=[4, 1], b1=[0, 0], c0=[2, 1]))
    index.remove(create_df(spark, "doc_id string", [("a",)]))
    question = create_df(spark, "questions", [{"question_id": 1, "embedding": [1, 0]}])
    assert collect_sorted_tuples(index.search(question), "hit_rank", "chunk_id") == [
        (1, "b0"),
        (2, "c0"),
    ]


def test_search_finds_rare_language_outside_nearest_cells(spark, tmp_path):
    english = [
        {"chunk_id": f"en{n}", "language": "en", "embedding": [9, n / 10]}
        for n in range(4)
    ]
    chunks = create_df(
        spark,
        "chunk_vectors",
        [*english, {"chunk_id": "pt", "language": "pt", "embedding": [0, 1]}],
    )
    index = VectorIndex(spark, str(tmp_path), dimensions=2, cells_searched=1)
    index.build(chunks, cells=2)
    question = create_df(
        spark, "questions", [{"question_id": 1, "language": "pt", "embedding": [1, 0]}]
    )
    assert collect_sorted_tuples(search(question, chunks, index=index).ranked) == [
        (1, 1, "pt", 0.0)
    ]


def test_empty_index_returns_no_hits(spark, sample_folder, tmp_path):
    index = VectorIndex(spark, str(tmp_path))
    index.build(
        create_df(
            spark, "chunk_vectors", [{"chunk_id": "unusable", "embedding": [0.0] * 768}]
        )
    )
    assert index.search(Tables(spark, sample_folder)["questions"]).isEmpty()


@pytest.mark.parametrize("folder", ["awkward_folder", "sample_folder"])
def test_confident_answers_from_index_match_exact_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {
        row["question_id"]: row for row in run_duckdb_query(folder, ANSWER_QUESTIONS)
    }
    indexed = {
        row["question_id"]: row
        for row in records(queries.answer_from_index(spark, folder))
    }
    assert indexed.keys() == exact.keys()
    assert all(
        len(indexed[key]["sources"]) == len(exact[key]["sources"]) for key in exact
    )
    confident = [key for key, row in exact.items() if not row["escalate"]]
    matching = [
        key
        for key in confident
        if all(indexed[key][c] == exact[key][c] for c in ("answer", "confidence"))
    ]
    assert len(matching) >= 0.95 * len(confident) > 0


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    loaded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    patients = create_df(
        spark, "outpatients", [{"id": "1", "gender": "MALE"}, {"id": "2"}]
    )
    loaded_warehouse.load(
        {"dim_patient": patients.withColumnRenamed("id", "patient_id")}
    )
    return loaded_warehouse


def test_each_generated_statement_returns_records_or_error(spark, store, warehouse):
    def model(prompts):
        assert all(
            "dim_patient(patient_id:varchar(36)" in prompt.instructions
            for prompt in prompts
        )
        return [f"```sql\n{prompt.text}\n```" for prompt in prompts]

    outcomes = {
        "SELECT gender FROM dim_patient; DROP VIEW dim_patient;": [
            '{"gender":"MALE"}',
            '{"gender":null}',
        ],
        "SELECT 1 FROM dim_survey;": [""],
        "DROP VIEW dim_patient;": [generated_sql.NO_STATEMENT_ERROR],
        "SELECT age FROM dim_patient;": ["UNRESOLVED_COLUMN"],
        "SELECT raise_error(patient_id) AS e FROM dim_patient;": [
            "USER_RAISED_EXCEPTION"
        ],
        f"SELECT * FROM parquet.`{warehouse.store.paths('dim_patient')[0]}`;": [
            "TABLE_OR_VIEW_NOT_FOUND"
        ],
        "SELECT java_method('java.lang.System', 'getenv');": [
            generated_sql.UNSAFE_STATEMENT_ERROR
        ],
        "SELECT (WITH t AS (SELECT IDENTIFIER('try_' || 'reflect')('java.util.UUID', 'randomUUID') AS u) FROM t);": [
            generated_sql.UNSAFE_STATEMENT_ERROR
        ],
        "SELECT TRANSFORM(gender) USING 'cat' AS (g) FROM dim_patient;": [
            generated_sql.UNSAFE_STATEMENT_ERROR
        ],
        "SELECT transform(array(1), x -> x + 1) AS identifier, 'reflect' AS r;": [
            '{"identifier":[2],"r":"reflect"}'
        ],
        "SELECT 1 / (length(patient_id) - 1) AS q FROM dim_patient;": [
            "DIVIDE_BY_ZERO"
        ],
    }
    questions = create_df(
        spark,
        "questions",
        [{"question_id": n, "question": text} for n, text in enumerate(outcomes)],
    )
    replies = generated_sql.generate_sql(questions, Chat(model), store)
    result = collect_sorted_tuples(
        generated_sql.execute_generated_sql(replies, warehouse),
        "question_id",
        "record",
        "error",
    )
    expected = [
        (n, part) for n, parts in enumerate(outcomes.values()) for part in parts
    ]
    assert len(result) == len(expected)
    for (question_id, record, error), (expected_id, part) in zip(result, expected):
        assert (
            question_id == expected_id
            and part in (record or error or "")
            and bool(part) == bool(record or error)
        )


def test_storage_failure_is_raised_not_reported_as_statement_error(
    spark, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "file").write_text("not a folder")
    monkeypatch.setattr(
        Store, "new_path", lambda store, table: str(tmp_path / "file" / table)
    )
    replies = create_df(
        spark,
        "question_id long, reply string, error string",
        [(1, "SELECT * FROM dim_patient;", None)],
    )
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        generated_sql.execute_generated_sql(replies, warehouse)


def test_logged_statement_results_match_duckdb(spark, sample_folder):
    result = records(queries.answer_with_generated_sql(spark, sample_folder))
    statements = {
        row["question_id"]: row["statement"]
        for row in run_duckdb_query(sample_folder, EXTRACT_SQL)
    }
    assert {row["question_id"]: row["statement"] for row in result} == statements
    answered_ids = {row["question_id"] for row in result if row["record"]}
    assert answered_ids
    ctes = (
        f"WITH fact_treatments AS ({FACT_TREATMENTS}), dim_patient AS ({DIM_PATIENT}) "
    )
    for question_id in answered_ids:
        actual = [
            list(json.loads(row["record"]).values())
            for row in result
            if row["question_id"] == question_id
        ]
        expected = [
            list(row.values())
            for row in run_duckdb_query(sample_folder, ctes + statements[question_id])
        ]
        assert sorted(actual, key=str) == sorted(expected, key=str)
