"""Daily pipeline: load landing files into the warehouse and treatment documents, then write the replica and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession

from stewardlake.plans.publishing import REPORTS, DailyReports
from stewardlake.plans.replica import Replica
from stewardlake.session import run_concurrently, temporary_scratch
from stewardlake.sources.formats import GZIPPED_JSON_LINES, JSON_LINES
from stewardlake.sources.landing import Landing, read_landing
from stewardlake.sources.store import Step, count_rows
from stewardlake.warehouse.documents import (
    TREATMENT_DOCUMENTS,
    offload_documents,
    open_collection,
)
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import STAR
from stewardlake.warehouse.star import materialize_patient_join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolders:
    """Output locations for the daily run."""

    warehouse: str
    documents: str
    replica: str
    reports: str
    handover: str

    @classmethod
    def under(cls, root: str) -> OutputFolders:
        """Build the output paths as subfolders of `root`, each named after its field."""
        return cls(**{name: f"{root}/{name}" for name in cls.__annotations__})


def run_daily_offload(
    spark: SparkSession,
    landing_folder: str,
    code_lists: DataFrame,
    outputs: OutputFolders,
    run_date: date,
    replica_rows: int | None = None,
    retries: int = 1,
    strict: bool = False,
    gzip: bool = True,
) -> DataFrame:
    """Run the pipeline for one date and return (stage, dataset, row_count), read back from each stage's latest output.

    The run is idempotent: each stage records the date in the same commit as its rows. Rerunning a date after an
    interruption at any point runs only the unfinished stages and appends no duplicates.

    Args:
        landing_folder: Contains the seven landing datasets. If one is missing, the run fails before writing anything.
        code_lists: The diagnosis and indication codes.
        replica_rows: Row limit per replica table, for producing a preview.
        retries: Maximum number of retries for a failed stage.
        strict: Fail on rows that the warehouse rejects instead of quarantining them.
        gzip: Compress the documents and the replica, which as plain JSON are many times the size of the warehouse.
    """
    raw_landing = read_landing(spark, landing_folder)
    step = Step(f"daily run {run_date:%Y%m%d}")
    json_format = GZIPPED_JSON_LINES if gzip else JSON_LINES
    warehouse = Warehouse(spark, outputs.warehouse)
    collection = open_collection(spark, outputs.documents, json_format)
    replica = Replica(spark, outputs.replica, json_format)
    reports = DailyReports(spark, outputs.reports, run_date)

    @cache
    def parse_landing() -> Landing:
        return materialize_patient_join(raw_landing.parsed_once())

    def load_warehouse() -> None:
        warehouse.refresh(parse_landing(), code_lists, strict, step)

    def append_documents() -> None:
        offload_documents(parse_landing(), collection, step=step)

    def append_replica() -> None:
        replica.copy_from(warehouse, max_rows=replica_rows, step=step)

    def deliver_reports() -> None:
        reports.publish(warehouse, step)
        reports.deliver(outputs.handover)

    def run_stages(*stages: Callable[[], object]) -> None:
        run_concurrently(spark, lambda stage: _with_retries(stage, retries), stages)

    with temporary_scratch(spark):
        if not (warehouse.store.has_done(step) and collection.has_done(step)):
            run_stages(parse_landing)
            run_stages(load_warehouse, append_documents)
        run_stages(append_replica, deliver_reports)

    stage_outputs = {
        "warehouse": warehouse.read_all(),
        "documents": {
            TREATMENT_DOCUMENTS: collection.read_last_written(TREATMENT_DOCUMENTS)
        },
        "replica": {name: replica.store.read_last_written(name) for name in STAR},
        "reports": {name: reports.read(name) for name in REPORTS},
    }
    counts = (
        count_rows(spark, datasets).selectExpr(f"'{stage}' AS stage", "*")
        for stage, datasets in stage_outputs.items()
    )
    return reduce(DataFrame.union, counts)


def _with_retries(stage: Callable[[], object], retries: int) -> object:
    for _ in range(retries):
        try:
            return stage()
        except Exception:
            log.warning(
                "Stage %s failed and is tried again", stage.__name__, exc_info=True
            )
    return stage()
