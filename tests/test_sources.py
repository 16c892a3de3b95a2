"""Tests for delimited files, the landing zone, columnar JSON, document folders and JDBC."""

import json
import random

import pytest

from stewardlake.corpus.queries import validate_document_files
from stewardlake.schemas import FLOAT, INT, TEXT, struct
from stewardlake.sources import large_files
from stewardlake.sources.columnar_json import to_columnar_documents
from stewardlake.sources.delimited import read_delimited
from stewardlake.sources.formats import COMMA_DELIMITED, PIPE_DELIMITED
from stewardlake.sources.jdbc import Database
from stewardlake.sources.landing import (
    DATASETS,
    Landing,
    read_dataset,
    read_landing,
    write_landing,
)
from stewardlake.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    records,
    collect_sorted_tuples,
)

SCHEMA = struct(code=TEXT, staff=INT, weight=FLOAT)


@pytest.fixture(params=["one task per file", "split files"])
def splits_files(request, configure, monkeypatch):
    """Run a test twice: with one task per file, and with thresholds lowered to force file splitting."""
    if request.param == "split files":
        monkeypatch.setattr(large_files, "MAX_SPLITS_IN_ONE_TASK", 0)
        configure({"spark.sql.files.maxPartitionBytes": 1500})
    return request.param == "split files"


@pytest.fixture
def scan(spark, tmp_path, splits_files):
    def write_and_read(*contents, **options):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content.encode())
        return collect_sorted_tuples(
            read_delimited(spark, [str(tmp_path)], SCHEMA, **options)
        )

    return write_and_read


def test_columns_are_matched_by_header_name(scan):
    content = 'weight|extra|code|staff\r\n1.5|x|005|2\r\n|x|NA|\r\nNULL|x|"a|""b"""|3\r\n||NULL|4\r\n'
    assert scan(content) == [
        (None, 4, None),
        ("005", 2, 1.5),
        ("NA", None, None),
        ('a|"b"', 3, None),
    ]


def test_null_markers_are_configurable(scan):
    assert scan("code|staff|weight\nNULL|NA|NA\n", null_markers=["NA"]) == [
        ("NULL", None, None)
    ]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("code|staff|weight\na|many|1\n", "Malformed value in column staff"),
        ("code|staff|weight\na|1.5|1\n", "Malformed value in column staff"),
        ("code|staff|weight\na|1|NaN\n", "Malformed value in column weight"),
        ("code|staff|weight\na||1\n", "Missing value in required column staff"),
        ('staff|weight|code\n1|1|"open\n2|2|b\n', "never closed"),
        ("code|staff|weight\na|1|1|1\n", "MALFORMED"),
        ("code|weight\na|1\n", r"\['staff'\] are missing"),
    ],
)
def test_rejects_malformed_files(scan, content, message):
    with pytest.raises(Exception, match=message):
        scan(content, required=["staff"])


def test_rejects_files_with_mismatched_headers(scan):
    with pytest.raises(Exception, match="has the header"):
        scan("code|staff|weight\na|1|2\n", "code|weight|staff\na|2|1\n")


def test_quoted_value_can_span_multiple_splits(scan):
    note = 'a "quoted"|line\n\n' * 400
    escaped = note.replace('"', '""')
    assert scan(f'code|staff|weight\n"{escaped}"|1|\n\nlast|2|') == [
        (note, 1, None),
        ("last", 2, None),
    ]


def test_large_file_is_read_in_parallel_and_preserves_rows_with_unescaped_quotes(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 1500})
    path = tmp_path / "huge.csv"
    path.write_text(
        "code|staff|weight\n"
        + "".join(f'"two\nlines"|{n}|\none|{n}|\n' for n in range(1500))
    )
    df = read_delimited(spark, [str(path)], SCHEMA)
    assert collect_sorted_tuples(df.groupBy("code").count()) == [
        ("one", 1500),
        ("two\nlines", 1500),
    ]
    assert largest_partition_share(df) < 0.4

    path.write_text("code|staff|weight\n" + '5" tall|1|\n' * 4000)
    assert (
        collect_sorted_tuples(read_delimited(spark, [str(path)], SCHEMA))
        == [('5" tall', 1, None)] * 4000
    )


def test_parsing_is_consistent_across_split_sizes_and_line_endings(scan):
    raw_to_parsed = {
        '5" wound': '5" wound',
        '"a\r\nb"': "a\r\nb",
        '"\r"': "\r",
        '"x|""\n""|y"': 'x|"\n"|y',
        'a""': 'a""',
    }
    rng = random.Random(0)
    fields = rng.choices(list(raw_to_parsed), k=900)
    lines = [
        "weight|staff|code",
        *(f"|{index}|{field}" for index, field in enumerate(fields)),
    ]
    expected = [
        (raw_to_parsed[field], index, None) for index, field in enumerate(fields)
    ]
    assert scan(
        *(line_ending.join(lines) + line_ending for line_ending in ("\n", "\r\n", "\r"))
    ) == sorted(expected * 3)


@pytest.mark.parametrize(
    "file_format", [PIPE_DELIMITED, COMMA_DELIMITED], ids=["pipe", "comma"]
)
def test_delimited_round_trip_preserves_arbitrary_text(
    spark, tmp_path, file_format, splits_files
):
    rng = random.Random(0)
    values = [
        "".join(rng.choices('a"\\|,\r\n\t #é💊', k=rng.randint(1, 6)))
        for _ in range(2000)
    ]
    df = create_df(spark, "first string, last string", zip(values, reversed(values)))
    file_format.write(df, str(tmp_path / "out"))
    assert_same_rows(
        read_delimited(spark, [str(tmp_path / "out")], df.schema, file_format), df
    )


def test_landing_round_trip_preserves_values_except_null_markers(
    spark, awkward_folder, tmp_path
):
    original = Landing.from_tables(Tables(spark, awkward_folder))
    write_landing(original, str(tmp_path))
    reloaded = read_landing(spark, str(tmp_path))
    for key, dataset in DATASETS.items():
        rows = records(getattr(original, key).select(dataset.schema.names))
        expected = [
            {
                name: None if value in ("", "NULL") else value
                for name, value in row.items()
            }
            for row in rows
        ]
        assert_same_rows(getattr(reloaded, key), expected)


def test_landing_reads_plain_files_and_reports_missing_filename(spark, tmp_path):
    (tmp_path / "Countries.csv").write_text(
        "name|iso|sub_region_code\nNamibia|NA|018\n", encoding="utf-8-sig"
    )
    assert collect_sorted_tuples(read_dataset(spark, str(tmp_path), "countries")) == [
        ("NA", "Namibia", "018")
    ]
    with pytest.raises(FileNotFoundError, match="Surveys.csv"):
        read_dataset(spark, str(tmp_path), "surveys")


def test_columnar_documents_preserve_numbers_and_nulls(spark):
    df = create_df(spark, "id string, amount int", [("c", 3), ("a", None), ("b", -2)])
    documents = [
        json.loads(document)
        for (document,) in collect_sorted_tuples(
            to_columnar_documents(df, ["id"], block_rows=2)
        )
    ]
    assert documents == [
        {"id": {"0": "a", "1": "b"}, "amount": {"0": None, "1": -2}},
        {"id": {"2": "c"}, "amount": {"2": 3}},
    ]


def test_upload_validation_applies_to_files_in_folder(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a.txt", "sub/a.txt", "B.MD", "c.docx"):
        (tmp_path / name).write_text("text")
    validated_df = validate_document_files(spark, "", files_folder=str(tmp_path))
    assert collect_sorted_tuples(
        validated_df, "suffix", "size_bytes", "language", "doc_type", "reject_reason"
    ) == [
        (".docx", 4, "en", "other", "bad_suffix"),
        (".md", 4, "en", "other", None),
        (".txt", 4, "en", "other", None),
        (".txt", 4, "en", "other", None),
    ]
    assert len(set(collect_sorted_tuples(validated_df, "doc_id"))) == 4


def test_validation_includes_empty_and_hidden_files(spark, tmp_path):
    (tmp_path / "_old").mkdir()
    files = {
        "empty.txt": "",
        "empty.exe": "",
        "_notes.md": "a",
        ".txt": "ab",
        "_old/b 1%.md": "abc",
        "c.gz": "abcd",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    validated_df = validate_document_files(spark, "", files_folder=str(tmp_path))
    reject_reason = "bad_suffix"
    expected = [
        (0, None),
        (0, reject_reason),
        (1, None),
        (2, reject_reason),
        (3, None),
        (4, reject_reason),
    ]
    assert (
        collect_sorted_tuples(validated_df, "size_bytes", "reject_reason") == expected
    )


def test_database_append_replace_and_parallel_read(spark, tmp_path):
    # Derby ships with Spark and runs as an embedded, in-memory database.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database("jdbc:derby:memory:sources;create=true", max_connections=3)
    database.append("staff", create_df(spark, "ID int, DOCTORS int", [(1, 10)]))
    database.append(
        "staff", create_df(spark, "DOCTORS int, ID int", [(20, 50), (30, None)])
    )
    staff_df = database.read(spark, "staff", split_by="ID")
    assert staff_df.rdd.getNumPartitions() == 3 and collect_sorted_tuples(staff_df) == [
        (None, 30),
        (1, 10),
        (50, 20),
    ]
    database.replace_rows("staff", create_df(spark, "ID int, DOCTORS int", [(2, 5)]))
    assert collect_sorted_tuples(database.read(spark, "staff")) == [(2, 5)]
