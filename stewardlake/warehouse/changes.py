"""Change data capture for treatments. Nightly exports resend and correct rows; the latest export of each is current."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, max_by, struct, when

from stewardlake.functions.cleaning import timestamp_ntz_literal
from stewardlake.operators.keys import last_per_key
from stewardlake.schemas import TIME, TREATMENTS, extend_schema
from stewardlake.session import materialize, temporary_scratch
from stewardlake.sources.store import Step, Store, append, upsert

CURRENT_TREATMENTS = "current_treatments"
TREATMENT_CHANGES = "treatment_changes"


def current_treatments(treatments: DataFrame) -> DataFrame:
    """Return the most recently exported row for each treatment ID."""
    return last_per_key(treatments, ["id"], ["exported_at"])


def merge_deliveries(store: Store, deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert named deliveries, in any order, into the current treatments table and return that table.

    Each delivery is one commit that writes only the changed rows. Deliveries already merged under the same name are
    skipped, so an interrupted run resumes where it stopped.
    """
    store.create(
        {CURRENT_TREATMENTS: extend_schema(TREATMENTS, first_exported_at=TIME)}
    )
    for name, delivery in deliveries.items():
        step = Step(f"delivery {name}")
        if not store.has_done(step):
            with temporary_scratch(store.spark):
                store.commit(
                    upsert(
                        CURRENT_TREATMENTS, _find_changed_rows(store, delivery), "id"
                    ),
                    step=step,
                )
    return store.read(CURRENT_TREATMENTS)


def changes_since(treatments: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the current row of each treatment that is new since `cutoff` or differs from its state before it.

    Adds `change_type` ('insert' or 'update') and, for updates, `changed_columns` with the sorted column names.
    """
    compare_cols = sorted(set(treatments.columns) - {"id", "exported_at"})
    row_struct = struct(*(name for name in treatments.columns if name != "id"))
    exported_at = col("exported_at")
    versions = treatments.groupBy("id").agg(
        max_by(row_struct, exported_at).alias("current"),
        max_by(
            row_struct, when(exported_at < timestamp_ntz_literal(cutoff), exported_at)
        ).alias("old"),
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> current.{name}, NULL, '{name}')" for name in compare_cols
    )
    return versions.selectExpr(
        "id",
        "if(old IS NULL, 'insert', 'update') AS change_type",
        f"if(old IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        "current.*",
    ).filter("changed_columns IS DISTINCT FROM ''")


def write_change_feed(
    treatments: DataFrame, cutoff: datetime, store: Store, step: Step | None = None
) -> DataFrame:
    """Append the output of `changes_since` to the replica's change feed and return the full feed."""
    store.commit(
        append(TREATMENT_CHANGES, changes_since(treatments, cutoff)), step=step
    )
    return store.read(TREATMENT_CHANGES)


def _find_changed_rows(store: Store, delivery: DataFrame) -> DataFrame:
    """Return the rows that a delivery inserts or updates. Only the stored table's IDs and timestamps are shuffled."""
    stored_times = store.read(CURRENT_TREATMENTS, delivery.select("id")).selectExpr(
        "id", "first_exported_at AS stored_first", "exported_at AS stored_last"
    )
    export_times = materialize(
        delivery.groupBy("id")
        .agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("last"))
        .join(stored_times, "id", "left")
    )
    first_export = least("first", "stored_first").alias("first_exported_at")
    newer_df = export_times.filter("stored_last IS NULL OR last > stored_last").select(
        "id", first_export
    )
    # A late-arriving export does not replace the stored row, but may move its first_exported_at earlier.
    backdated_df = materialize(
        export_times.filter("last <= stored_last AND first < stored_first").select(
            "id", first_export
        )
    )
    stored_df = store.read(CURRENT_TREATMENTS, backdated_df.select("id")).drop(
        "first_exported_at"
    )
    return (
        current_treatments(delivery)
        .join(newer_df, "id")
        .unionByName(stored_df.join(backdated_df, "id"))
    )
