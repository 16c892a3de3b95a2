"""Replay a request log, computing the outcome each request would have under sequential processing.

No per-document loop is needed. A document exists if and only if its latest valid upload or delete was an upload, and
its version follows from the number of updates since creation. Both are running aggregates, so they are computed in
blocks, which spreads a skewed document's requests across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stewardlake.corpus.validation import REQUEST_ORDER
from stewardlake.operators.ordering import Sequences

_EXISTS_AFTER = "CASE action WHEN 'upload' THEN true WHEN 'delete' THEN false END"
_IS_UPDATE = "if(action = 'update', 1, 0)"
_OUTCOME = """
    CASE WHEN action IS NULL THEN 'rejected'
         WHEN action = 'upload' THEN if(was_present, 'exists', 'created')
         WHEN was_present IS NOT TRUE THEN 'not_found'
         WHEN action = 'update' THEN 'updated'
         WHEN action = 'delete' THEN 'deleted'
         ELSE 'found' END
"""


def replay_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `outcome`, `version_after` and `title_after` to deduplicated, validated requests.

    `catalog` is the state before the first request. The version and title are null while a document does not exist.
    """
    # Model each existing document as an upload with a null timestamp, which sorts before every request.
    seed_events = catalog.selectExpr(
        "id AS doc_id", "'upload' AS action", "version AS first_version", "title"
    )
    events = requests.selectExpr(
        "*",
        "if(reject_reason IS NULL, request_type, NULL) AS action",
        "1 AS first_version",
    )
    history = (
        Sequences.of(
            events.unionByName(seed_events, allowMissingColumns=True),
            ["doc_id"],
            REQUEST_ORDER,
        )
        .with_preceding(
            sums={"earlier_updates": expr(_IS_UPDATE)},
            lasts={"was_present": expr(_EXISTS_AFTER)},
        )
        .with_columns(
            outcome=expr(_OUTCOME),
            is_present=expr(f"coalesce({_EXISTS_AFTER}, was_present)"),
        )
        .with_columns(
            own_offset=expr(
                "if(outcome = 'created', first_version - earlier_updates, NULL)"
            ),
            own_title=expr(
                "CASE outcome WHEN 'created' THEN title WHEN 'updated' THEN nullif(title, '') END"
            ),
        )
        .with_preceding(
            lasts={
                "earlier_offset": col("own_offset"),
                "earlier_title": col("own_title"),
            }
        )
    )
    version_expr = (
        f"int(coalesce(own_offset, earlier_offset) + earlier_updates + {_IS_UPDATE})"
    )
    return history.rows.filter("request_id IS NOT NULL").selectExpr(
        *requests.columns,
        "outcome",
        f"if(is_present, {version_expr}, NULL) AS version_after",
        "if(is_present, coalesce(own_title, earlier_title), NULL) AS title_after",
    )
