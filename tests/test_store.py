"""Tests that store commits are atomic, are applied exactly once and never modify existing files."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from stewardlake.schemas import LONG, TEXT, struct
from stewardlake.sources import store as store_module
from stewardlake.sources.store import Step, Store, append, delete, replace, upsert
from tests.support import (
    Stopped,
    get_executed_plan,
    create_df,
    stopping_before_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id long, tag string", values)


def test_changes_apply_in_order(spark, store, rows):
    store.commit(
        append("t", rows((1, "a"), (2, "a"), (3, "b"), (None, "a"))),
        append("t", rows((4, None))),
    )
    store.commit(
        upsert("t", rows((2, "c"), (5, "b")), "id"),
        delete("t", rows((0, "b"), (0, None)).select("tag")),
    )
    store.commit(append("t", rows((3, "b"))))
    reopened_store = Store(spark, store.folder.path)
    assert collect_sorted_tuples(reopened_store.read("t")) == [
        (None, "a"),
        (1, "a"),
        (2, "c"),
        (3, "b"),
        (4, None),
    ]
    assert reopened_store.version == 3


def test_read_by_key_returns_current_matching_rows(store, rows):
    keys_df = rows((0, "a"), (0, "a"), (0, None)).select("tag")
    store.commit(append("t", rows((1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None))))
    assert collect_sorted_tuples(store.read("t", keys_df)) == [
        (1, "a"),
        (2, "a"),
        (3, "a"),
    ]
    store.commit(
        upsert("t", rows((1, "b"), (4, "a")), "id"),
        delete("t", rows((2, None)).select("id")),
    )
    assert collect_sorted_tuples(store.read("t", keys_df)) == [(3, "a"), (4, "a")]


def test_reads_have_snapshot_isolation(store, rows):
    store.commit(replace("t", rows((1, "old"))))
    snapshot_df, (old_path,) = store.read("t"), store.paths("t")
    store.commit(replace("t", rows((2, "new"))))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(store.read("t")),
    ) == ([(1, "old")], [(2, "new")])
    assert store.unused_paths() == [old_path]


def test_failed_commit_leaves_all_tables_unchanged(store, rows):
    store.commit(replace("a", rows((1, "old"))), replace("b", rows((1, "old"))))
    failing_df = store.read("b").withColumn("tag", raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        store.commit(replace("a", rows((2, "new"))), replace("b", failing_df))
    assert (
        collect_sorted_tuples(store.read("a"))
        == collect_sorted_tuples(store.read("b"))
        == [(1, "old")]
    )


def test_step_commits_are_idempotent(store, rows):
    with stopping_before_commit(lambda path: True), pytest.raises(Stopped):
        store.commit(append("t", rows((0, "x"))), step=Step("job", 0))
    for step_number in (0, 0, 1, 0):
        store.commit(
            append("t", rows((step_number, "x"))), step=Step("job", step_number)
        )
    assert collect_sorted_tuples(store.read("t"), "id") == [(0,), (1,)]


def test_second_writer_fails_on_commit_conflict(spark, store, rows, monkeypatch):
    original_stage = store.stage

    def stage_with_concurrent_commit(*args):
        Store(spark, store.folder.path).commit(append("t", rows((1, "first"))))
        return original_stage(*args)

    monkeypatch.setattr(store, "stage", stage_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        store.commit(append("t", rows((2, "second"))))
    assert collect_sorted_tuples(store.read("t")) == [(1, "first")]


def test_columns_are_matched_by_name(spark, store):
    store.create({"t": struct(id=LONG, tag=TEXT)})
    assert (
        store.read("t").dtypes == [("id", "bigint"), ("tag", "string")]
        and store.read("t").isEmpty()
    )
    store.commit(
        append("t", create_df(spark, "tag string, id int", [("a", 1)])),
        append("t", spark.range(2, 3)),
    )
    assert collect_sorted_tuples(store.read("t")) == [(1, "a"), (2, None)]
    with pytest.raises(ValueError, match="extra"):
        store.commit(append("t", spark.range(1).toDF("extra")))


def test_create_preserves_existing_rows_unless_recreate_is_set(store, rows):
    store.commit(append("t", rows((1, "a"))))
    store.create({"t": struct(id=LONG)})
    assert store.read("t").count() == 1
    store.create({"t": struct(id=LONG)}, recreate=True)
    assert store.read("t").columns == ["id"] and store.read("t").isEmpty()


def test_upserts_beyond_max_parts_trigger_compaction(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    for version in "abc":
        store.commit(upsert("t", rows((1, version), (ord(version), version)), "id"))
    assert len(store.paths("t")) == 1
    assert collect_sorted_tuples(store.read("t")) == [
        (1, "c"),
        (97, "a"),
        (98, "b"),
        (99, "c"),
    ]


def test_many_small_changes_do_not_rewrite_large_table(spark, store, rows):
    store.commit(
        append(
            "t", spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS tag")
        )
    )
    (base_path,) = store.paths("t")
    for batch in range(30):
        store.commit(
            upsert("t", rows((batch, "new")), "id"),
            delete("t", rows((2 * batch - 20, None)).select("id")),
        )
    assert store.paths("t")[0] == base_path and len(store.paths("t")) < 16
    assert collect_sorted_tuples(store.read("t").filter("tag = 'new'"), "id") == [
        (n,) for n in range(30) if n % 2 or n > 20
    ]
    assert store.read("t").count() == 20_000 - 16


def test_changes_larger_than_table_trigger_immediate_compaction(
    spark, store, rows, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    store.commit(append("t", rows((1, "old"), (-1, "old"))))
    store.commit(
        upsert(
            "t",
            spark.range(2000).selectExpr("id", "sha2(string(id), 256) AS tag"),
            "id",
        )
    )
    assert len(store.paths("t")) == 1 and store.read("t").count() == 2001
    matched_df = store.read("t", rows((-1, None), (5000, None)).select("id"))
    assert "PushedFilters: [In(id" in get_executed_plan(
        matched_df
    ) and collect_sorted_tuples(matched_df) == [(-1, "old")]


def test_empty_changes_add_no_parts_and_small_appends_are_compacted(
    store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store.commit(
        append("t", rows((0, "a"))),
        upsert("t", rows(), "id"),
        delete("t", rows().select("id")),
    )
    assert len(store.paths("t")) == 1 and store.read_last_written("t").isEmpty()
    for row_id in range(1, 5):
        store.commit(append("t", rows((row_id, "a"))))
        assert collect_sorted_tuples(store.read_last_written("t")) == [(row_id, "a")]
    assert len(store.paths("t")) == 2 and store.read("t").count() == 5


def test_append_rejects_lossy_cast_from_double_to_long(spark, store, rows):
    store.commit(append("t", rows((1, "a"))))
    with pytest.raises(ValueError, match="fractions"):
        store.commit(append("t", create_df(spark, "id double", [(2.75,)])))


def test_store_can_be_copied_to_new_location(spark, tmp_path, rows):
    Store(spark, str(tmp_path / "here")).commit(append("t", rows((1, "a"))))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "here", tmp_path / "over there"))
    )
    assert collect_sorted_tuples(copied_store.read("t")) == [(1, "a")]
    assert Path(copied_store.paths("t")[0]).parts[-3] == "over there"
