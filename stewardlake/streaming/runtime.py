"""Shared streaming utilities: a file source, deduplication, and an exactly-once sink that writes to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack, suppress
from dataclasses import dataclass
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from stewardlake.schemas import TABLES
from stewardlake.session import (
    STATE_SETTINGS,
    materialize,
    temporary_scratch,
    with_settings,
)
from stewardlake.sources.store import Change, Step, Store, upsert


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the input table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(input_dir)


@dataclass(frozen=True)
class StoreStream:
    """A stream that writes each micro-batch to a store as a single commit.

    The commit records the batch ID, so a batch replayed after a restart is a no-op. The checkpoint is kept inside
    the store so that neither can be moved or lost without the other.

    `shared` returns a context manager for a resource reused by all batches of a run. The resource is passed to
    `changes_for` as its second argument and closed when the run ends.
    """

    name: str
    rows: DataFrame
    store: Store
    changes_for: Callable[..., Sequence[Change]]
    shared: Callable[[], AbstractContextManager] | None = None

    def catch_up(self) -> Store:
        """Process all available data, then stop."""
        with ExitStack() as run:
            self._start(run, availableNow=True).awaitTermination()
        return self.store

    def keep_current(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at each trigger interval until the returned query is stopped."""
        with ExitStack() as run:
            query = self._start(run, processingTime=interval)
            if self.shared:
                Thread(
                    target=_close_on_termination,
                    args=(query, run.pop_all()),
                    daemon=True,
                ).start()
        return query

    def _start(self, run: ExitStack, **trigger: bool | str) -> StreamingQuery:
        spark = self.store.spark
        resources = [run.enter_context(self.shared())] if self.shared else []
        # A query copies the session config when it starts. Values set by the caller take precedence.
        with with_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in STATE_SETTINGS.items()
            },
        ):
            return (
                self.rows.writeStream.outputMode("update")
                .option(
                    "checkpointLocation",
                    self.store.folder.child(f"_streams/{self.name}"),
                )
                .foreachBatch(
                    lambda batch_df, batch_id: self._commit_batch(
                        batch_df, batch_id, *resources
                    )
                )
                .trigger(**trigger)
                .start()
            )

    def _commit_batch(
        self, batch_df: DataFrame, batch_id: int, *resources: object
    ) -> None:
        step = Step(f"stream {self.name}", batch_id)
        with temporary_scratch(self.store.spark):
            # Materialize once, even if the batch is already committed. This advances Spark's state store and gives
            # joins an input of known size in the store's own session, where adaptive query execution is enabled.
            materialized_df = materialize(batch_df, self.store.spark)
            if not self.store.has_done(step):
                self.store.commit(
                    *self.changes_for(materialized_df, *resources), step=step
                )


def _close_on_termination(query: StreamingQuery, run: ExitStack) -> None:
    # Failures are suppressed here because the query itself reports them to the caller.
    with run, suppress(StreamingQueryException):
        query.awaitTermination()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how far apart duplicates arrive.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so hot keys do not cause skew.
    It re-emits a row in every batch containing a duplicate, so the batch timestamp identifies the first occurrence.
    """
    grouped = df.withColumn("stamp", batch_timestamp()).groupBy(df.columns)
    return (
        grouped.agg(is_only_in_current_batch(col("stamp")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def batch_timestamp() -> Column:
    """Return a timestamp that identifies the current micro-batch.

    In a stream, `current_timestamp()` is fixed per batch: Spark logs the value before running the batch and reuses it
    on task retries and after a restart. Timestamps are only compared for equality, so their order does not matter.
    """
    return current_timestamp()


def is_only_in_current_batch(timestamp_col: Column) -> Column:
    """Build an aggregate that checks if all `batch_timestamp` values are from the current batch; null if none exist."""
    return (F.min(timestamp_col) == batch_timestamp()) & (
        F.max(timestamp_col) == batch_timestamp()
    )


def add_to_stored_counts(
    store: Store, table: str, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to the stored counts and return the totals for the affected keys, which must be non-null."""
    stored_counts = store.read(table, increments.select(*keys)).select(
        increments.columns
    )
    count_cols = [name for name in increments.columns if name not in keys]
    return (
        stored_counts.unionByName(increments)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def counting_stream(
    store: Store, table: str, increments: DataFrame, keys: Sequence[str]
) -> StoreStream:
    """Maintain running totals per key in `table` from a stream of bigint increments."""
    store.create({table: increments.schema})
    return StoreStream(
        table,
        increments,
        store,
        lambda batch_df: [
            upsert(table, add_to_stored_counts(store, table, batch_df, keys), *keys)
        ],
    )
