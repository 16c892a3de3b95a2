"""Streaming job that detects page content changes between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from stewardlake.operators.ordering import Sequences
from stewardlake.schemas import LONG, TEXT, TIME, struct
from stewardlake.site.pages import FETCH_ORDER, PAGE_KEY
from stewardlake.sources.store import Change, Store, append, upsert
from stewardlake.streaming.runtime import StoreStream

PAGE_CHANGES = "page_changes"
FETCH_DIGESTS = "fetch_digests"

_PAGE_CHANGE_SCHEMA = struct(
    base_url=TEXT,
    url=TEXT,
    fetches=LONG,
    changes=LONG,
    latest_fetch_id=LONG,
    content_since=TIME,
)


def page_change_stream(fetches: DataFrame, store: Store) -> StoreStream:
    """Maintain each page's fetch count, change count and the start time of its current content in `PAGE_CHANGES`.

    A late-arriving fetch can fall between any two earlier ones, so a digest of every fetch is stored and the
    summaries of the pages in each micro-batch are recomputed from their full history.
    """
    digests = fetches.filter("body IS NOT NULL").selectExpr(
        *PAGE_KEY, *FETCH_ORDER, "unhex(sha2(body, 256)) AS digest"
    )
    store.create({PAGE_CHANGES: _PAGE_CHANGE_SCHEMA, FETCH_DIGESTS: digests.schema})

    def build_changes(batch_df: DataFrame) -> list[Change]:
        stored_digests = store.read(FETCH_DIGESTS, batch_df.select(*PAGE_KEY))
        summaries = summarise_changes(stored_digests.unionByName(batch_df).distinct())
        return [
            append(FETCH_DIGESTS, batch_df.distinct()),
            upsert(PAGE_CHANGES, summaries, *PAGE_KEY),
        ]

    return StoreStream(PAGE_CHANGES, digests, store, build_changes)


def summarise_changes(digests: DataFrame) -> DataFrame:
    """Aggregate each page's full, deduplicated fetch history into one `PAGE_CHANGES` row."""
    sequences = Sequences.of(digests, PAGE_KEY, FETCH_ORDER).with_preceding(
        lasts={"previous": col("digest")}
    )
    return sequences.rows.groupBy(*PAGE_KEY).agg(
        expr("count(*) AS fetches"),
        expr("count_if(digest != previous) AS changes"),
        max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("latest_fetch_id"),
        expr(
            "max(fetched_at) FILTER (WHERE digest IS DISTINCT FROM previous) AS content_since"
        ),
    )
