"""Streaming job that applies document uploads, updates and deletes to a knowledge base."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stewardlake.corpus.history import initialize_history, replayed_changes
from stewardlake.corpus.knowledge_base import KnowledgeBase
from stewardlake.streaming.runtime import StoreStream


def document_stream(requests: DataFrame, kb: KnowledgeBase) -> StoreStream:
    """Build a stream that applies requests in event-time order, regardless of arrival order.

    While the stream runs, it must be the only writer to the knowledge base.
    """
    return StoreStream(
        "document_requests",
        initialize_history(kb, requests),
        kb.store,
        partial(replayed_changes, kb),
    )
