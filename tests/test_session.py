"""Tests for the shared checkpoint directory and concurrent jobs."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from stewardlake.session import (
    CHECKPOINT_SETTING,
    broadcast_value,
    materialize,
    run_concurrently,
    shared_folder,
    temporary_scratch,
)


def make_session_without_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_session_without_folder(master))


def test_local_mode_sets_default_checkpoint_dir():
    session = make_session_without_folder("local[2]")
    session.sparkContext.setCheckpointDir.assert_not_called()
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_removes_only_tables_created_in_scope(spark):
    def create_table_file(_=None):
        return Path(
            urlparse(materialize(spark.range(1, numPartitions=1)).inputFiles()[0]).path
        )

    existing_path = create_table_file()
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        scratch_paths = [
            create_table_file(),
            *run_concurrently(spark, create_table_file, ["in another thread"]),
        ]
        assert all(path.exists() for path in scratch_paths)
        raise ZeroDivisionError
    assert not any(path.exists() for path in scratch_paths)
    assert existing_path.exists() and create_table_file().exists()


def test_other_jobs_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]


def test_temporary_scratch_releases_broadcast_on_exit(spark):
    with temporary_scratch(spark):
        broadcast = broadcast_value(spark, "value")
        assert broadcast._jbroadcast.isValid()
    assert not broadcast._jbroadcast.isValid()
