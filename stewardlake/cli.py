"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stewardlake.assistant.answers import answer_questions
from stewardlake.assistant.replies import Chat
from stewardlake.assistant.synced_index import SyncedIndex
from stewardlake.cohort.extraction import (
    COHORT_INQUIRIES,
    OperationalTables,
    export_landing_zone,
)
from stewardlake.corpus.catalog import list_documents
from stewardlake.corpus.embedding import Embedder
from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.corpus.maintenance import (
    delete_documents,
    ingest_documents,
    retry_documents,
    update_documents,
)
from stewardlake.plans.daily import OutputFolders, run_daily_offload
from stewardlake.plans.partner_marts import (
    deliver_partner_marts,
    partners_by_sub_region,
)
from stewardlake.schemas import TABLES
from stewardlake.session import build_session, temporary_scratch
from stewardlake.site.crawl import crawl_and_ingest
from stewardlake.sources.document_files import read_document_files
from stewardlake.sources.formats import COMMA_DELIMITED, JSON_LINES, PARQUET
from stewardlake.sources.store import Store, count_table_rows
from stewardlake.sources.tables import Tables
from stewardlake.streaming.ready_made import STREAMS
from stewardlake.streaming.runtime import read_file_stream
from stewardlake.warehouse.adhoc import run_sql
from stewardlake.warehouse.loading import Warehouse

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]
Query = Callable[[SparkSession, str], DataFrame]

SAVE_FORMATS = {"parquet": PARQUET, "csv": COMMA_DELIMITED, "json": JSON_LINES}

# The packages that have a `queries` module.
QUERY_PACKAGES = (
    "cohort",
    "warehouse",
    "reports",
    "audits",
    "models",
    "corpus",
    "site",
    "assistant",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, preview or save its result, and clean up its intermediate tables."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stewardlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        result = options.job(spark, options)
        if options.save:
            SAVE_FORMATS[options.format].write(result, options.save)
        else:
            result.show(options.show, truncate=options.width)


def discover_queries() -> dict[str, Query]:
    """Return the query functions from each package's `queries` module, keyed by PACKAGE.NAME."""
    modules = {
        package: importlib.import_module(f"stewardlake.{package}.queries")
        for package in QUERY_PACKAGES
    }
    return {
        f"{package}.{name}": query
        for package in modules
        for name, query in get_module_queries(modules[package]).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` whose first parameters are (spark, folder), keyed by name."""
    queries = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_local_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "folder",
        ]:
            queries[name] = function
    return queries


def _export_landing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract the pseudonymised cohort from the operational tables and write the seven landing datasets."""
    table_names = [field.name for field in fields(OperationalTables)]
    source = OperationalTables(
        *(
            PARQUET.read(spark, [f"{options.source}/{name}.parquet"])
            for name in table_names
        )
    )
    return export_landing_zone(source, options.landing, options.inquiries)


def _daily_offload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the landing files into the warehouse, documents, replica and reports."""
    code_lists = _read(spark, options.code_lists, "code_lists")
    outputs = OutputFolders.under(options.output)
    offload_kwargs = {
        "replica_rows": options.replica_rows,
        "strict": options.strict,
        "gzip": options.gzip,
    }
    return run_daily_offload(
        spark, options.landing, code_lists, outputs, options.date, **offload_kwargs
    )


def _deliver_marts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export each partner's data mart and reports, replacing the previous delivery."""
    warehouse = Warehouse(spark, options.warehouse)
    partners = (
        PARQUET.read(spark, [options.partners])
        if options.partners
        else partners_by_sub_region(warehouse)
    )
    return deliver_partner_marts(warehouse, partners, options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against a stored warehouse."""
    return run_sql(
        spark,
        Warehouse(spark, options.warehouse).read_all(),
        options.statement,
        options.parameters,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of text, Markdown and PDF files, or a table of upload requests, into a knowledge base."""
    return ingest_documents(
        _open_knowledge_base(spark, options), _read_uploads(spark, options)
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace documents with the new versions in a table of requests."""
    return update_documents(
        _open_knowledge_base(spark, options),
        _read(spark, options.requests, "document_requests"),
    )


def _delete(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the delete requests in a table, removing the documents and all their vectors."""
    return delete_documents(
        _open_knowledge_base(spark, options),
        _read(spark, options.requests, "document_requests"),
    )


def _retry(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retry pending and failed documents, after a model outage or with a different page reader."""
    return retry_documents(
        _open_knowledge_base(spark, options), _read_uploads(spark, options)
    )


def _documents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a knowledge base's documents, most recently updated first."""
    return list_documents(_open_knowledge_base(spark, options).catalog()).orderBy(
        "list_position"
    )


def _crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Crawl stored fetches, then add, update and delete knowledge base pages to match the reachable pages."""
    return crawl_and_ingest(
        _read(spark, options.fetches, "site_pages"),
        _open_knowledge_base(spark, options),
    ).documents


def _build_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build or incrementally sync a knowledge base's vector index, so that searches avoid a full scan."""
    index = SyncedIndex(_open_knowledge_base(spark, options), options.index)
    index.catch_up()
    return index.cell_sizes()


def _answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a table of questions from a knowledge base."""
    knowledge_base = _open_knowledge_base(spark, options)
    return answer_questions(
        _read(spark, options.questions, "questions"),
        knowledge_base.vectors(),
        Store(spark, options.output),
        replace(options.chat_model, refusals=knowledge_base.embedder.refusals),
        knowledge_base.embedder,
        index=SyncedIndex(knowledge_base, options.index) if options.index else None,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates its tables from incoming Parquet files."""

    def read_table_stream(table: str) -> DataFrame:
        return read_file_stream(
            spark, f"{options.arrivals}/{table}", table, options.files_per_batch
        )

    stream = STREAMS[options.stream](
        read_table_stream, Tables(spark, options.tables), options.output
    )
    if options.every:
        stream.keep_current(options.every).awaitTermination()
    else:
        stream.catch_up()
    return count_table_rows(stream.store, stream.store.tables())


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a store's heavily modified tables and list its unused folders."""
    store = Store(spark, options.store)
    store.compact()
    return spark.createDataFrame(
        [(path,) for path in store.unused_paths()], "unused_folder string"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query against a folder of Parquet tables."""
    return discover_queries()[options.query](spark, options.tables)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return PARQUET.read(spark, [path], TABLES[table])


def _read_uploads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.files:
        return read_document_files(
            spark, options.files, options.language, options.doc_type
        )
    return _read(spark, options.requests, "document_requests")


def _open_knowledge_base(
    spark: SparkSession, options: argparse.Namespace
) -> KnowledgeBase:
    embedder = Embedder(
        options.embedding_model, options.dimensions, refusals=tuple(options.refusal)
    )
    return KnowledgeBase(spark, options.base, options.page_reader, embedder)


def _imported(name: str) -> Any:
    module, _, attribute = name.partition(":")
    try:
        return getattr(importlib.import_module(module), attribute)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {name}: {error}") from error


def _named_chat(name: str) -> Chat:
    return Chat(_imported(name), name=name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stewardlake", description="Run one Spark job and show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        command = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, formatter_class=formatter
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        command.add_argument(
            "--format",
            choices=SAVE_FORMATS,
            default="parquet",
            help="of the saved result",
        )
        command.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="otherwise, how many rows to print",
        )
        command.add_argument(
            "--width",
            type=int,
            default=60,
            metavar="CHARS",
            help="per printed value; 0 for all",
        )
        return command

    _add_warehouse_jobs(add_command)
    _add_knowledge_base_jobs(add_command)
    _add_builtin_jobs(add_command)
    compact = add_command("compact", _compact)
    compact.add_argument(
        "--store",
        required=True,
        metavar="FOLDER",
        help="any folder that a job has written",
    )
    return parser


def _add_warehouse_jobs(
    add_command: Callable[[str, Job], argparse.ArgumentParser],
) -> None:
    export = add_command("export-landing", _export_landing)
    source_files = ", ".join(
        f"{field.name}.parquet" for field in fields(OperationalTables)
    )
    export.add_argument(
        "--source", required=True, metavar="FOLDER", help=f"holds {source_files}"
    )
    export.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="gets the seven landing datasets",
    )
    export.add_argument(
        "--inquiries",
        type=int,
        nargs="+",
        default=COHORT_INQUIRIES,
        help="the cohort's periods",
    )

    daily = add_command("daily-offload", _daily_offload)
    daily.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="holds the seven landing datasets",
    )
    daily.add_argument(
        "--code-lists",
        required=True,
        metavar="PARQUET",
        help="the diagnosis and indication codes",
    )
    daily.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets one subfolder per target",
    )
    daily.add_argument(
        "--date", required=True, type=date.fromisoformat, metavar="YYYYMMDD"
    )
    daily.add_argument(
        "--replica-rows",
        type=int,
        metavar="ROWS",
        help="cap each replica table, for a preview",
    )
    daily.add_argument(
        "--strict",
        action="store_true",
        help="fail on a row that does not fit, not quarantine it",
    )
    daily.add_argument(
        "--gzip",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="compress the documents and the replica",
    )

    marts = add_command("deliver-marts", _deliver_marts)
    marts.add_argument("--warehouse", required=True, metavar="FOLDER")
    marts.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets partners/PARTNER/DATASET",
    )
    marts.add_argument(
        "--partners",
        metavar="PARQUET",
        help="rows (partner, country_iso); else one per sub-region",
    )

    sql = add_command("sql", _sql)
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True, metavar="FOLDER")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        metavar="JSON",
        help="values for the statement's :name markers",
    )


def _add_knowledge_base_jobs(
    add_command: Callable[[str, Job], argparse.ArgumentParser],
) -> None:
    def add_kb_command(name: str, job: Job) -> argparse.ArgumentParser:
        command = add_command(name, job)
        command.add_argument(
            "--base", required=True, metavar="FOLDER", help="the knowledge base"
        )
        command.add_argument(
            "--embedding-model",
            type=_imported,
            default=Embedder.model,
            metavar="MODULE:FUNCTION",
        )
        command.add_argument(
            "--dimensions",
            type=int,
            default=Embedder.dimensions,
            help="the length of its vectors",
        )
        command.add_argument(
            "--page-reader",
            type=_imported,
            metavar="MODULE:FUNCTION",
            help="without one, PDFs fail",
        )
        refusal_help = (
            "an error by which a model blames one text; any other fails the job"
        )
        command.add_argument(
            "--refusal",
            type=_imported,
            nargs="+",
            default=[],
            metavar="MODULE:CLASS",
            help=refusal_help,
        )
        return command

    for command in (add_kb_command("ingest", _ingest), add_kb_command("retry", _retry)):
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--files", metavar="FOLDER")
        source_group.add_argument("--requests", metavar="PARQUET")
        command.add_argument("--language", help="of all the files in the folder")
        command.add_argument("--doc-type", help="of all the files in the folder")

    add_kb_command("update", _update).add_argument(
        "--requests", required=True, metavar="PARQUET"
    )
    add_kb_command("delete", _delete).add_argument(
        "--requests", required=True, metavar="PARQUET"
    )
    add_kb_command("documents", _documents)
    add_kb_command("crawl", _crawl).add_argument(
        "--fetches", required=True, metavar="PARQUET"
    )
    add_kb_command("build-index", _build_index).add_argument(
        "--index", required=True, metavar="FOLDER"
    )

    answer = add_kb_command("answer", _answer)
    answer.add_argument("--questions", required=True, metavar="PARQUET")
    answer.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="keeps the answers and the model's replies",
    )
    answer.add_argument(
        "--chat-model", type=_named_chat, default=Chat(), metavar="MODULE:FUNCTION"
    )
    answer.add_argument(
        "--index", metavar="FOLDER", help="search this index and not every chunk"
    )


def _add_builtin_jobs(
    add_command: Callable[[str, Job], argparse.ArgumentParser],
) -> None:
    def add_command_with_choices(
        name: str, job: Job, choices: dict[str, Callable]
    ) -> argparse.ArgumentParser:
        command = add_command(name, job)
        command.add_argument(
            name,
            choices=choices,
            metavar=name.upper(),
            help="one of those listed below",
        )
        command.epilog = "\n".join(
            f"{choice}\n    {inspect.getdoc(choices[choice]).splitlines()[0]}"
            for choice in choices
        )
        return command

    stream = add_command_with_choices("stream", _stream, STREAMS)
    stream.add_argument(
        "--arrivals",
        required=True,
        metavar="FOLDER",
        help="has a subfolder per arriving table",
    )
    stream.add_argument(
        "--tables",
        default=".",
        metavar="FOLDER",
        help="holds the static tables as NAME.parquet",
    )
    stream.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="keeps the tables and the stream's progress",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else stop when current",
    )
    stream.add_argument("--files-per-batch", type=int, metavar="FILES")

    query = add_command_with_choices("query", _query, discover_queries())
    query.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds the tables as NAME.parquet",
    )
