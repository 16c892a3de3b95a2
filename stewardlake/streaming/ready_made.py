"""Factories that build each stream with default settings from streaming sources, static tables and an output path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.sources.landing import Landing
from stewardlake.sources.store import Store
from stewardlake.sources.tables import Tables
from stewardlake.streaming.documents import document_stream
from stewardlake.streaming.pages import page_change_stream
from stewardlake.streaming.questions import escalation_stream, question_monitor_stream
from stewardlake.streaming.runtime import StoreStream
from stewardlake.streaming.treatments import (
    drug_class_stream,
    fact_stream,
    unit_prevalence_stream,
)

# Maps an input table name to its streaming DataFrame.
StreamSourceFactory = Callable[[str], DataFrame]


def fact_treatments(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Build the treatment fact table stream, which applies corrections and ignores redelivered rows."""
    landing = Landing.from_tables(tables)
    store = Store(tables.spark, output)
    return fact_stream(arrivals_of("treatments"), landing, tables["code_lists"], store)


def drug_class_counts(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Build the stream that counts treatments per week and drug class."""
    return drug_class_stream(arrivals_of("treatments"), Store(tables.spark, output))


def unit_prevalence(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Build the stream that computes prevalence per unit from independent registration and treatment sources."""
    return unit_prevalence_stream(
        arrivals_of("outpatients"),
        arrivals_of("treatments"),
        Store(tables.spark, output),
    )


def document_requests(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Seed a knowledge base from the static catalog and vectors, and build its upload, update and delete stream."""
    kb = KnowledgeBase(tables.spark, output)
    kb.adopt(tables.path("document_catalog"), tables.path("chunk_vectors"))
    return document_stream(arrivals_of("document_requests"), kb)


def escalations(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Build the stream that queues questions that need a human expert."""
    return escalation_stream(
        arrivals_of("questions"), tables["chunk_vectors"], Store(tables.spark, output)
    )


def question_monitor(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Build the stream that counts total, invalid and declined questions per day and language."""
    return question_monitor_stream(
        arrivals_of("questions"), Store(tables.spark, output)
    )


def page_changes(
    arrivals_of: StreamSourceFactory, tables: Tables, output: str
) -> StoreStream:
    """Build the stream that tracks each page's change count and the start time of its current content."""
    return page_change_stream(arrivals_of("site_pages"), Store(tables.spark, output))


STREAMS: dict[str, Callable[[StreamSourceFactory, Tables, str], StoreStream]] = {
    "fact-treatments": fact_treatments,
    "drug-class-counts": drug_class_counts,
    "unit-prevalence": unit_prevalence,
    "document-requests": document_requests,
    "escalations": escalations,
    "question-monitor": question_monitor,
    "page-changes": page_changes,
}
