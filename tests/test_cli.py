"""End-to-end CLI tests, from input files to output tables."""

import uuid
from datetime import datetime

import pytest

from stewardlake.cli import main, discover_queries
from stewardlake.sources.landing import Landing, write_landing
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables
from tests.support import read_records, collect_sorted_tuples, write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_and_read(job, *args, **options):
        result_path = str(tmp_path / f"result-{uuid.uuid4().hex}")
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([job, *args, *flags, "--save", result_path])
        return spark.read.parquet(result_path)

    return run_and_read


def test_daily_offload_then_sql(spark, run, awkward_folder, tmp_path):
    tables = Tables(spark, awkward_folder)
    write_landing(Landing.from_tables(tables), str(tmp_path / "in"))
    row_counts = run(
        "daily-offload",
        "--gzip",
        landing=tmp_path / "in",
        code_lists=tables.path("code_lists"),
        output=tmp_path / "out",
        date="20270101",
        replica_rows=2,
    )
    assert set(
        collect_sorted_tuples(row_counts.filter("stage = 'replica'"), "row_count")
    ) == {(2,)}
    assert list((tmp_path / "out" / "documents").rglob("part-*.json.gz"))
    statement = "SELECT count(*) AS n FROM dim_survey WHERE year >= :year"
    surveys = run(
        "sql",
        statement,
        warehouse=tmp_path / "out" / "warehouse",
        parameters='{"year": 2024}',
    )
    assert collect_sorted_tuples(surveys) == [
        (len(read_records(awkward_folder, "surveys")),)
    ]


def test_crawl_ingest_then_answer(run, awkward_folder, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "ward guide.md").write_text(
        "Count every patient present at eight in the morning."
    )
    # Synthetic test question.
    question = {
        "question_id": 1,
        "question": "Count every patient present in the morning?",
        "top_k": 1,
    }
    write_table(tmp_path / "questions.parquet", "questions", [question])

    base = tmp_path / "base"
    assert not run(
        "crawl", fetches=f"{awkward_folder}/site_pages.parquet", base=base
    ).isEmpty()
    assert collect_sorted_tuples(
        run("ingest", files=tmp_path / "files", base=base), "status"
    ) == [("ingested",)]
    assert run("build-index", base=base, index=tmp_path / "index").count() > 1
    for options in ({}, {"index": tmp_path / "index"}):
        answers = run(
            "answer",
            questions=tmp_path / "questions.parquet",
            base=base,
            output=tmp_path / "out",
            **options,
        )
        assert collect_sorted_tuples(
            answers.selectExpr("confidence", "sources[0].filename")
        ) == [("high", "ward guide.md")]


def test_apply_requests_then_compact_and_list(spark, run, tmp_path):
    actions = [
        ("upload", "kept"),
        ("upload", "deleted"),
        ("update", "kept"),
        ("delete", "deleted"),
    ]
    file = {
        "filename": "a.txt",
        "title": "Title",
        "file_bytes": b"text",
        "requested_at": datetime(2026, 4, 1),
    }
    requests = [
        file | {"request_id": n, "request_type": kind, "doc_id": doc}
        for n, (kind, doc) in enumerate(actions)
    ]
    write_table(tmp_path / "requests.parquet", "document_requests", requests)
    for job in ("ingest", "update", "delete"):
        run(job, requests=tmp_path / "requests.parquet", base=tmp_path / "base")
    store = Store(spark, str(tmp_path / "base"))
    original_paths = store.paths("vectors")
    unused_paths = {
        folder
        for (folder,) in collect_sorted_tuples(run("compact", store=tmp_path / "base"))
    }
    (compacted_path,) = store.paths("vectors")
    assert set(original_paths) <= unused_paths and compacted_path not in unused_paths
    assert collect_sorted_tuples(
        run("documents", base=tmp_path / "base"), "id", "version", "total"
    ) == [("kept", 2, 1)]


def test_stream_resumes_from_checkpoint(run, tmp_path):
    def add_file_and_run_stream(name, day):
        treatment = {
            "id": name,
            "atc5_code": "J01CA04",
            "exported_at": datetime(2026, 4, day),
        }
        write_table(
            tmp_path / "in" / "treatments" / f"{name}.parquet",
            "treatments",
            [treatment],
        )
        return collect_sorted_tuples(
            run(
                "stream",
                "drug-class-counts",
                arrivals=tmp_path / "in",
                output=tmp_path / "out",
            )
        )

    assert add_file_and_run_stream("first", 1) == [("weekly_drug_classes", 1)]
    assert add_file_and_run_stream("second", 20) == [("weekly_drug_classes", 2)]


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text
        for name, query in discover_queries().items()
    )


def test_builtin_query_prints_result(spark, awkward_folder, capsys):
    main(["query", "reports.drug_class_frequency", "--tables", awkward_folder])
    assert "J01" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "reports.no_such_report", "--tables", awkward_folder])


def test_query_saves_result_as_csv(spark, awkward_folder, tmp_path):
    output_dir = tmp_path / "surveys"
    main(
        [
            "query",
            "cohort.extract_surveys",
            "--tables",
            awkward_folder,
            "--save",
            str(output_dir),
            "--format",
            "csv",
        ]
    )
    (path,) = output_dir.glob("*.csv")
    assert path.read_text().startswith("id,id_inquiry,id_institution\n")
