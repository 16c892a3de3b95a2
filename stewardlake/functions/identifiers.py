"""Deterministic, content-derived IDs that are stable across task retries and reruns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    sha1,
    substring,
    translate,
)


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Compute the version 5 UUID of a name (RFC 4122) entirely in the JVM."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat(
        regexp_replace(substring(digest, 1, 16), "(.{8})(.{4}).(.{3})", "$1-$2-5$3-"),
        variant,
        substring(digest, 18, 3),
        lit("-"),
        substring(digest, 21, 12),
    )


def chunk_id(doc_id: Column, chunk_index: Column) -> Column:
    """A chunk's readable id, such as 'doc1::chunk::0'."""
    return concat(doc_id, lit("::chunk::"), chunk_index.cast("string"))
