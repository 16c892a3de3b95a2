"""Streaming jobs for incoming treatments and patient registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stewardlake.functions.cleaning import drug_class
from stewardlake.operators.conform import (
    get_valid_rows,
    conform_to_schema,
    storage_schema,
)
from stewardlake.operators.joins import get_new_rows
from stewardlake.operators.keys import last_per_key
from stewardlake.schemas import DOUBLE, LONG, TEXT, TIME, extend_schema, struct
from stewardlake.session import materialize
from stewardlake.sources.filesystem import Folder
from stewardlake.sources.formats import DENSE_PARQUET
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Change, Store, append, upsert
from stewardlake.streaming.runtime import (
    StoreStream,
    add_to_stored_counts,
    batch_timestamp,
    counting_stream,
    deduplicate_stream,
    is_only_in_current_batch,
)
from stewardlake.warehouse.schema import FACT, FACT_SCHEMA, QUARANTINE
from stewardlake.warehouse.star import build_fact_rows, build_patient_lookup

WEEKLY_DRUG_CLASSES = "weekly_drug_classes"
UNIT_PREVALENCE = "unit_prevalence"

_CURRENT_FACT_SCHEMA = extend_schema(FACT_SCHEMA, exported_at=TIME)
_REJECTED_EXPORT_SCHEMA = struct(
    treatment_id=TEXT, exported_at=TIME, reject_reason=TEXT, rejected_row=TEXT
)


def fact_stream(
    treatments: DataFrame, landing: Landing, code_lists: DataFrame, store: Store
) -> StoreStream:
    """Maintain the `FACT` table with each treatment's latest export that conforms to the schema.

    Patients, units and other lookup data come from `landing` as of stream start. Nonconforming exports are
    deduplicated and written to `QUARANTINE`.
    """
    store.create(
        {
            FACT: storage_schema(_CURRENT_FACT_SCHEMA),
            QUARANTINE: _REJECTED_EXPORT_SCHEMA,
        }
    )
    lookup = build_patient_lookup(landing)

    def build_changes(batch_df: DataFrame) -> list[Change]:
        conformed_df = conform_to_schema(
            build_fact_rows(lookup.added_to(batch_df), code_lists), _CURRENT_FACT_SCHEMA
        )
        materialized_df = materialize(conformed_df, file_format=DENSE_PARQUET)
        rejected_df = (
            materialized_df.filter("reject_reason IS NOT NULL")
            .select(_REJECTED_EXPORT_SCHEMA.names)
            .distinct()
        )
        return [
            *_build_latest_export_changes(get_valid_rows(materialized_df), store),
            append(
                QUARANTINE,
                get_new_rows(
                    rejected_df, store.read(QUARANTINE), ["treatment_id", "exported_at"]
                ),
            ),
        ]

    return StoreStream(FACT, treatments, store, build_changes)


def _build_latest_export_changes(df: DataFrame, store: Store) -> list[Change]:
    """Build the changes that write each treatment's latest row, unless the stored row is at least as recent.

    Only corrections are upserted. New treatments are appended, so they never trigger a full table rewrite.
    """
    key = "treatment_id"
    stored_df = store.read(FACT, df.select(key)).selectExpr(
        key, "exported_at AS stored_at", "true AS corrects"
    )
    joined_df = (
        last_per_key(df, [key], ["exported_at"])
        .join(stored_df, key, "left")
        .fillna({"corrects": False})
    )
    newer_df = joined_df.filter("(exported_at <= stored_at) IS NOT TRUE").drop(
        "stored_at"
    )
    staging_dir = Folder(
        store.spark,
        store.stage(FACT, newer_df.sortWithinPartitions("corrects", key), ["corrects"]),
    )
    inserts_path, updates_path = (
        staging_dir.child(p) if staging_dir.has(p) else None
        for p in ("corrects=false", "corrects=true")
    )
    return [upsert(FACT, updates_path, key), append(FACT, inserts_path)]


def drug_class_stream(treatments: DataFrame, store: Store) -> StoreStream:
    """Maintain the frequency per week_start and drug_class in `WEEKLY_DRUG_CLASSES`, ignoring duplicate rows."""
    exports = treatments.filter("atc5_code IS NOT NULL").select(
        "id", "exported_at", drug_class(col("atc5_code")).alias("drug_class")
    )
    week_start_expr = "date_sub(date(exported_at), weekday(date(exported_at)))"
    increments = deduplicate_stream(exports).selectExpr(
        f"{week_start_expr} AS week_start", "drug_class", "1L AS frequency"
    )
    return counting_stream(
        store, WEEKLY_DRUG_CLASSES, increments, ["week_start", "drug_class"]
    )


def unit_prevalence_stream(
    patients: DataFrame, treatments: DataFrame, store: Store
) -> StoreStream:
    """Maintain each unit's patient count, treated patient count and prevalence in `UNIT_PREVALENCE`.

    The two streams are unioned and aggregated per patient, so a registration and a treatment can arrive in either
    order. A patient is counted as treated in the first micro-batch by which both have arrived.
    """
    key = "unit_registration_id"
    store.create(
        {
            UNIT_PREVALENCE: struct(
                unit_registration_id=TEXT,
                patients=LONG,
                treated=LONG,
                prevalence=DOUBLE,
            )
        }
    )
    registrations = (
        patients.select("id", key).dropna().withColumn("registered", batch_timestamp())
    )
    prescriptions = (
        treatments.selectExpr("outpatient_id AS id")
        .dropna()
        .withColumn("prescribed", batch_timestamp())
    )
    increments = (
        registrations.unionByName(prescriptions, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max(key).alias(key),
            is_only_in_current_batch(col("registered")).alias("just_registered"),
            is_only_in_current_batch(col("prescribed")).alias("just_prescribed"),
        )
        .filter(f"{key} IS NOT NULL AND (just_registered OR just_prescribed)")
        .selectExpr(
            key,
            "bigint(just_registered) AS patients",
            "bigint(just_prescribed IS NOT NULL) AS treated",
        )
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        counts = add_to_stored_counts(store, UNIT_PREVALENCE, batch_df, [key])
        return [
            upsert(
                UNIT_PREVALENCE,
                counts.selectExpr("*", "treated / patients AS prevalence"),
                key,
            )
        ]

    return StoreStream(UNIT_PREVALENCE, increments, store, build_changes)
