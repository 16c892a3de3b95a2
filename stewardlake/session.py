"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stewardlake.sources.filesystem import Folder
from stewardlake.sources.formats import PARQUET, FileFormat

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Streaming state retains every key seen, which is too much to keep on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings do not affect results: every job also runs with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE handle skew below the `salted_join` threshold, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_SETTINGS,
    # A micro-batch needs more than the 100 generated classes cached by default, and would otherwise recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each stream runs in its own session; disabling isolation lets them share compiled classes and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loads write valid and rejected rows to two folders; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_clean_up: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def build_session(
    app_name: str = "stewardlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` adds to them or overrides them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder deleted at process exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stewardlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    parent = _temporary_folder.get() or shared_folder(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary folder that is deleted on exit.

    Intended for work that ends in a commit. DataFrames backed by those tables cannot be used after the block exits.
    """
    with ExitStack() as exit_stack:
        folder = exit_stack.enter_context(
            Folder(spark, shared_folder(spark)).temporary_subfolder()
        )
        exit_stack.callback(_temporary_folder.reset, _temporary_folder.set(folder))
        exit_stack.callback(_clean_up.reset, _clean_up.set(exit_stack))
        yield


def broadcast_value(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast a value whose size the caller has checked. Inside `temporary_scratch`, it is destroyed on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    if exit_stack := _clean_up.get():
        exit_stack.callback(broadcast.destroy)
    return broadcast


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, preserving its partitioning, to avoid recomputation after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame,
    session: SparkSession | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Write `df` to a scratch table (Parquet by default) and read it back in `session`, or its own session if omitted.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = session or df.sparkSession
    folder = scratch_folder(spark, "table")
    file_format.write(df, folder)
    return file_format.read(spark, [folder], df.schema)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job(item)` concurrently for all items, so that small tables do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
