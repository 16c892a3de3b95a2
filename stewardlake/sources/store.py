"""A file-based table store with atomic multi-table commits.

Spark's save modes are neither atomic nor idempotent: an interrupted overwrite loses the table, and a retried append
duplicates rows. Instead, every write goes to a new subdirectory, and a small JSON manifest written last lists the
subdirectories that make up each table. Data files are never modified or deleted, so a DataFrame read from a store
is a consistent snapshot that later commits do not affect.

A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import logging
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, takewhile
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit
from pyspark.sql.types import FractionalType, IntegralType, StructType

from stewardlake.operators.joins import filter_by_batch_keys
from stewardlake.operators.sizing import fits_broadcast_threshold, get_max_split_bytes
from stewardlake.session import run_concurrently
from stewardlake.sources.filesystem import Folder
from stewardlake.sources.formats import PARQUET, FileFormat
from stewardlake.sources.manifest import Manifest, Part, Table

log = logging.getLogger(__name__)

# Upserts and deletes are merge-on-read. Above this many parts, the newest are compacted, along with each older part
# that is at most `MERGE_RATIO` times their size. A large part is thus only rewritten for changes of comparable size.
MAX_PARTS = 24
MERGE_RATIO = 4
# Maximum number of lookup keys pushed down to the scan, which can then skip files that contain none of them.
MAX_PUSHED_KEYS = 10_000


class Step(NamedTuple):
    """An idempotency key for a unit of work: a daily run, a delivery, or micro-batch `number` of a stream."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class Change:
    """A write operation on one table. `rows` is a DataFrame, or a path to files already in the store's format."""

    table: str
    action: str
    rows: DataFrame | str | None
    key: tuple[str, ...] = ()
    schema: StructType | None = None


def replace(
    table: str, rows: DataFrame | str | None, schema: StructType | None = None
) -> Change:
    """Overwrite the table with `rows`, or truncate it if None. If given, `schema` replaces the table's schema."""
    return Change(table, "replace", rows, schema=schema)


def append(
    table: str, rows: DataFrame | str, schema: StructType | None = None
) -> Change:
    """Append `rows` to the table. Pass `schema` to add columns, which are null in existing rows."""
    return Change(table, "append", rows, schema=schema)


def upsert(table: str, rows: DataFrame | str, *key: str) -> Change:
    """Insert `rows`, replacing existing rows with the same key. Only the new rows are written."""
    return Change(table, "upsert", rows, key)


def delete(table: str, keys_df: DataFrame) -> Change:
    """Delete the rows that match `keys_df` on all of its columns."""
    return Change(table, "delete", keys_df, tuple(keys_df.columns))


class Store:
    """A collection of tables that share a root directory and file format.

    Compaction sorts rows by key, or by the table's sort columns in `layouts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        layouts: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format
        self._layouts = layouts or {}
        self._last_seen = Manifest()
        self._is_snapshot = False

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest().version

    def tables(self) -> list[str]:
        """Return the table names in creation order."""
        return list(self._manifest().tables)

    def columns(self, table: str) -> list[str]:
        """Return the table's column names."""
        return self._table(table).schema.names

    def paths(self, table: str) -> list[str]:
        """Return the table's data directories, so external tools can read an overwritten or append-only table."""
        return [
            self._full_path(part) for part in self._table(table).parts if part.adds_rows
        ]

    def unused_paths(self) -> list[str]:
        """Return the unreferenced data directories. They can be deleted once no job is reading or writing."""
        tables = self._manifest().tables
        referenced_paths = {
            "/".join(part.path.split("/")[:2])
            for table in tables.values()
            for part in table.parts
        }
        all_paths = (
            f"{table}/{name}" for table in tables for name in self.folder.names(table)
        )
        return [
            self.folder.child(path)
            for path in all_paths
            if path not in referenced_paths
        ]

    def snapshot(self) -> Store:
        """Return a store pinned to the current version, for consistent reads regardless of concurrent commits."""
        pinned = copy.copy(self)
        pinned._last_seen, pinned._is_snapshot = self._manifest(), True
        return pinned

    def last_number(self, step_name: str) -> int | None:
        """Return the highest step number committed under `step_name`, if any."""
        return self._manifest().steps.get(step_name)

    def has_done(self, step: Step | None) -> bool:
        """Return whether this step, or a later one with the same name, has been committed."""
        return (
            step is not None
            and self._manifest().steps.get(step.name, -1) >= step.number
        )

    def read(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally keeping only rows that match `keys_df` on its columns.

        The key filter runs before upserts and deletes are merged, which keeps unmatched rows out of that shuffle.
        """
        metadata = self._table(table)
        # Collecting the keys triggers a Spark job, which is only worthwhile if the table spans multiple splits.
        is_large = sum(part.size for part in metadata.parts) > get_max_split_bytes(
            self.spark
        )
        return self._read(
            metadata,
            keys_df,
            _build_key_filter(keys_df) if keys_df is not None and is_large else None,
        )

    def read_last_written(self, table: str) -> DataFrame:
        """Read only the rows written by the table's latest replace, append or upsert."""
        metadata = self._table(table)
        return self._read(
            Table(
                metadata.schema,
                (
                    (Part(metadata.last_written, "append"),)
                    if metadata.last_written
                    else ()
                ),
            )
        )

    def changes_since(self, table: str, version: int) -> list[Change]:
        """Return the changes needed to bring the table from `version` to the current version.

        If parts have been compacted since, an append may repeat rows that were already in the earlier version.
        """
        current = self._table(table)
        previous = Manifest.of_version(self.folder, version).tables[table]
        num_unchanged = len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1], zip(previous.parts, current.parts)
                )
            )
        )
        if not num_unchanged:
            return [replace(table, self._read(current))]
        return [
            Change(
                table,
                part.action,
                self._scan([part], _get_write_schema(part, current.schema)),
                part.key,
            )
            for part in current.parts[num_unchanged:]
        ]

    def create(self, schemas: Mapping[str, StructType], recreate: bool = False) -> None:
        """Create empty tables from `schemas` if they do not exist. With `recreate`, drop existing ones first."""
        manifest = self._manifest()
        tables_to_create = [
            name for name in schemas if recreate or name not in manifest.tables
        ]
        if tables_to_create:
            self._publish(
                manifest,
                {name: Table(schemas[name].toNullable()) for name in tables_to_create},
            )

    def stage(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write `rows` to a staging path and return it. Readers do not see them until a commit references the path."""
        path = self.new_path(table)
        self.file_format.write(rows, path, partition_by)
        return path

    def new_path(self, table: str) -> str:
        """Generate a unique path under the table's directory."""
        return self.folder.child(f"{table}/{uuid.uuid4().hex}")

    def commit(self, *changes: Change, step: Step | None = None) -> None:
        """Apply the changes atomically and in order. This is a no-op if `step` has already been committed.

        Columns are matched by name and missing ones are null. A missing table is created with the DataFrame's schema.
        """
        if self.has_done(step):
            return
        manifest = self._manifest()
        tables: dict[str, Table] = {}
        for change in changes:
            table = (
                tables.get(change.table)
                or manifest.tables.get(change.table)
                or self._new_table(change)
            )
            tables[change.table] = Table(
                change.schema or table.schema, table.parts, table.last_written
            )

        written_parts = run_concurrently(
            self.spark,
            lambda change: self._write(change, tables[change.table].schema),
            changes,
        )
        for change, new_parts in zip(changes, written_parts):
            table = tables[change.table]
            retained_parts = () if change.action == "replace" else table.parts
            last_path = (
                table.last_written
                if change.action == "delete"
                else next((part.path for part in new_parts), None)
            )
            tables[change.table] = Table(
                table.schema, retained_parts + new_parts, last_path
            )
        self._publish(manifest, tables, step)
        self._merge(
            {name: self._parts_to_merge(table) for name, table in tables.items()}
        )

    def compact(self) -> None:
        """Rewrite the tables that have upserts or deletes, so that reads become plain scans again."""
        self._merge(
            {
                name: len(table.parts)
                for name, table in self._manifest().tables.items()
                if table.keyed_parts
            }
        )

    def _parts_to_merge(self, table: Table) -> int:
        """Return how many of the newest parts should be compacted."""
        sizes = [part.size for part in table.parts]
        split_bytes = get_max_split_bytes(self.spark)
        if any(part.key for part in table.parts[1:]):
            # Upserts and deletes this large would make every read shuffle the whole table.
            if sum(part.size for part in table.parts[1:] if part.key) > max(
                split_bytes, sum(sizes) / MERGE_RATIO
            ):
                return len(sizes)
        elif self.file_format == PARQUET:
            sizes = list(takewhile(lambda size: size < split_bytes, reversed(sizes)))[
                ::-1
            ]
        else:
            # External consumers read appended text files directly, so leave them in place.
            return 0
        if len(sizes) <= MAX_PARTS:
            return 0
        count = len(sizes) - 2 * MAX_PARTS // 3
        while count < len(sizes) and sizes[-count - 1] <= MERGE_RATIO * sum(
            sizes[-count:]
        ):
            count += 1
        return count

    def _merge(self, counts: Mapping[str, int]) -> None:
        manifest = self._manifest()
        names = [name for name, count in counts.items() if count]
        if names:
            compacted = run_concurrently(
                self.spark,
                lambda name: self._merged(name, manifest.tables[name], counts[name]),
                names,
            )
            self._publish(manifest, dict(zip(names, compacted)))

    def _merged(self, name: str, table: Table, count: int) -> Table:
        """Compact the newest `count` parts into deletes against the older parts and one append of the live rows."""
        older_parts = table.parts[:-count]
        newer_parts = table.parts[-count:]
        keys = list(dict.fromkeys(part.key for part in newer_parts if part.key))
        # Sorted files let selective key lookups skip most of the data.
        sort_cols = self._layouts.get(name) or (
            keys[0] if keys else table.schema.names[:1]
        )
        changes = [
            append(
                name, self._sorted(Table(table.schema, newer_parts), list(sort_cols))
            )
        ]
        for key in keys if older_parts else ():
            key_schema = StructType([table.schema[column] for column in key])
            changes.insert(
                0,
                delete(
                    name,
                    self._scan(
                        [p for p in newer_parts if p.key == key], key_schema
                    ).distinct(),
                ),
            )
        parts = (
            part for change in changes for part in self._write(change, table.schema)
        )
        return Table(table.schema, (*older_parts, *parts), table.last_written)

    def _sorted(self, table: Table, sort_cols: list[str]) -> DataFrame:
        """Return the live rows sorted by `sort_cols`. Upserts and deletes keyed on them reuse the sort's shuffle."""
        quoted_cols = [f"`{name}`" for name in sort_cols]
        df, tombstones = (
            self._history(table)
            if any(part.adds_rows for part in table.parts)
            else (None, [])
        )
        tombstones_by_key = {
            tuple(keys_df.columns[:-1]): keys_df for keys_df in tombstones
        }
        if tuple(sort_cols) not in tombstones_by_key:
            return self._read(table).orderBy(*quoted_cols)
        has_key = reduce(and_, (col(column).isNotNull() for column in quoted_cols))
        tombstones_df = (
            tombstones_by_key.pop(tuple(sort_cols))
            .filter(has_key)
            .withColumnRenamed("_position", "_removed_at")
        )
        return (
            _drop_superseded_rows(
                df.withColumn("_added_at", col("_position")),
                list(tombstones_by_key.values()),
            )
            .unionByName(tombstones_df, allowMissingColumns=True)
            .repartitionByRange(*quoted_cols)
            .withColumn(
                "_removed_at",
                F.max("_removed_at").over(Window.partitionBy(*quoted_cols)),
            )
            .filter("_added_at >= coalesce(_removed_at, 0)")
            .drop("_added_at", "_removed_at")
            .sortWithinPartitions(*quoted_cols)
        )

    def _read(
        self,
        table: Table,
        keys_df: DataFrame | None = None,
        key_filter: Column | None = None,
    ) -> DataFrame:
        data_parts = [part for part in table.parts if part.adds_rows]

        def apply_key_filters(rows: DataFrame) -> DataFrame:
            rows = rows if key_filter is None else rows.filter(key_filter)
            return (
                rows
                if keys_df is None
                else filter_by_batch_keys(rows, keys_df, keys_df.columns).select(
                    rows.columns
                )
            )

        if not data_parts:
            return _align_to_schema(self.spark.range(0).drop("id"), table.schema).limit(
                0
            )
        if not any(part.key for part in table.parts[1:]):
            return apply_key_filters(self._scan(data_parts, table.schema))
        df, tombstones = self._history(table)
        return _drop_superseded_rows(apply_key_filters(df), tombstones)

    def _new_table(self, change: Change) -> Table:
        if not isinstance(change.rows, DataFrame) or change.action == "delete":
            raise KeyError(f"No table {change.table!r} in {self.folder.path}")
        return Table(change.rows.schema.toNullable())

    def _write(self, change: Change, schema: StructType) -> tuple[Part, ...]:
        """Stage the change's rows if needed and return their part, or an empty tuple if there are no rows."""
        if change.rows is None:
            return ()
        if isinstance(change.rows, DataFrame):
            aligned_df = _align_to_schema(
                change.rows, _get_write_schema(change, schema)
            )
            data_dir = Folder(self.spark, self.stage(change.table, aligned_df))
        else:
            data_dir = Folder(self.spark, change.rows)
        if self.file_format == PARQUET and data_dir.is_empty_parquet():
            return ()
        # Paths inside the store are kept relative so that the store can be moved; external paths stay full URIs.
        return (
            Part(
                data_dir.path.removeprefix(self.folder.child("")),
                change.action,
                change.key,
                data_dir.size(),
            ),
        )

    def _history(self, table: Table) -> tuple[DataFrame, list[DataFrame]]:
        """Return all row versions and, per set of key columns, the upsert and delete tombstones, with `_position`."""
        data_dfs: list[DataFrame] = []
        tombstones_by_key: dict[tuple[str, ...], list[DataFrame]] = defaultdict(list)
        # Consecutive appends share a position and are read in one scan.
        part_groups = (
            list(group)
            for _, group in groupby(
                table.parts, lambda part: part.path if part.key else None
            )
        )
        for position, group in enumerate(part_groups):
            part = group[0]
            df = self._scan(group, _get_write_schema(part, table.schema)).withColumn(
                "_position", lit(position)
            )
            if part.key and data_dfs:
                tombstones_by_key[part.key].append(df.select(*part.key, "_position"))
            if part.adds_rows:
                data_dfs.append(df)
        return reduce(DataFrame.union, data_dfs), [
            reduce(DataFrame.union, dfs) for dfs in tombstones_by_key.values()
        ]

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        return self.file_format.read(
            self.spark, [self._full_path(part) for part in parts], schema
        )

    def _full_path(self, part: Part) -> str:
        return part.path if ":/" in part.path else self.folder.child(part.path)

    def _table(self, name: str) -> Table:
        tables = self._manifest().tables
        if name not in tables:
            raise KeyError(f"No table {name!r} in {self.folder.path}")
        return tables[name]

    def _manifest(self) -> Manifest:
        if not self._is_snapshot:
            self._last_seen = self._last_seen.latest(self.folder)
        return self._last_seen

    def _publish(
        self,
        previous: Manifest,
        changed_tables: Mapping[str, Table],
        step: Step | None = None,
    ) -> None:
        steps = {**previous.steps, step.name: step.number} if step else previous.steps
        manifest = Manifest(
            previous.version + 1, {**previous.tables, **changed_tables}, steps
        )
        manifest.publish(self.folder)
        self._last_seen = manifest
        log.info(
            "Commit %d to %s changed %s",
            manifest.version,
            self.folder.path,
            ", ".join(changed_tables),
        )


def count_table_rows(store: Store, tables: Sequence[str]) -> DataFrame:
    """Read each table and return its (dataset, row_count). Empty tables have a count of 0."""
    return count_rows(store.spark, {table: store.read(table) for table in tables})


def count_rows(spark: SparkSession, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return (dataset, row_count) for each named DataFrame."""
    names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(datasets))).alias("dataset")
    )
    # Aggregate over a union to run a single Spark job instead of one per table.
    tagged_dfs = (df.select(lit(name), lit(True)) for name, df in datasets.items())
    union_df = reduce(
        DataFrame.union, tagged_dfs, names_df.withColumn("is_row", lit(False))
    )
    return union_df.groupBy("dataset").agg(count_if("is_row").alias("row_count"))


def _build_key_filter(keys_df: DataFrame) -> Column | None:
    """Build a pushdown predicate covering all the keys, or return None if they exceed the size or count limit."""
    if (
        not fits_broadcast_threshold(keys_df)
        or len(key_rows := keys_df.distinct().take(MAX_PUSHED_KEYS + 1))
        > MAX_PUSHED_KEYS
    ):
        return None
    return reduce(
        and_,
        (
            col(name).isin(list({key[name] for key in key_rows}))
            for name in keys_df.columns
        ),
    )


def _drop_superseded_rows(
    rows: DataFrame, tombstones: Sequence[DataFrame]
) -> DataFrame:
    """Drop rows superseded by a later upsert or delete, using one anti join per set of key columns."""
    rows = rows.alias("kept")
    is_older = col("kept._position") < col("later._position")
    for keys_df in tombstones:
        key_conditions = [
            col(f"kept.{name}") == col(f"later.{name}")
            for name in keys_df.columns
            if name != "_position"
        ]
        rows = rows.join(
            keys_df.alias("later"), [*key_conditions, is_older], "left_anti"
        )
    return rows.drop("_position")


def _get_write_schema(change: Change | Part, schema: StructType) -> StructType:
    return (
        StructType([schema[name] for name in change.key])
        if change.action == "delete"
        else schema
    )


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Avoids `DataFrame.to`, which rebuilds arrays element by element."""
    quoted_cols = {name: f"`{name}`" for name in rows.columns}
    unknown_cols = sorted(quoted_cols.keys() - set(schema.names))
    if unknown_cols:
        raise ValueError(f"The table has no columns {unknown_cols}")
    for field in rows.schema:
        if isinstance(field.dataType, FractionalType) and isinstance(
            schema[field.name].dataType, IntegralType
        ):
            raise ValueError(
                f"The integer column {field.name} would cut off the fractions of {field.dataType}"
            )
    casts = (
        f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    )
    return rows.selectExpr(*casts)
