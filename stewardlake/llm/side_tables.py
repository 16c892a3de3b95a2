"""Collect a side table, such as rules or test items, to the driver in size-bounded chunks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)


def collect_in_chunks(df: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect the distinct rows in chunks of at most `max_bytes`. An oversized row gets a chunk of its own."""
    return _parts(df.distinct(), max_bytes, depth=0)


def _parts(df: DataFrame, max_bytes: int, depth: int) -> Iterator[pa.Table]:
    row_json = to_json(struct(*df.columns))
    row_count, total_bytes = df.agg(count("*"), F.sum(octet_length(row_json))).first()
    if row_count > 1 and total_bytes > max_bytes:
        chunk_count = min(row_count, math.ceil(1.25 * total_bytes / max_bytes))
        row_chunk_id = pmod(xxhash64(lit(depth), row_json), lit(chunk_count))
        for chunk_id in range(chunk_count):
            yield from _parts(df.filter(row_chunk_id == chunk_id), max_bytes, depth + 1)
    elif row_count:
        yield df.toArrow()
