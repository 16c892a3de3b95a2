"""Column expressions for finding regex matches with their offsets and for replacing spans of text.

Spark arrays are immutable and its strings are scanned from the start, so a naive implementation of either operation is
quadratic in the text length. Processing `_CHUNK` items at a time limits the cost for very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    arrays_zip,
    ceil,
    concat,
    element_at,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    repeat,
    right,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARACTERS = 48

_CHUNK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda inside `body` uses it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, which must have no capturing groups.

    Each match is a struct of `start` and `end` in code points, its `value`, and the context `before` and `after` it.
    """
    # Each full match starts where the previous one ended, so cumulative match lengths give the end offsets.
    anchored_pattern = lit(rf"(?s)\G.*?({pattern})(?=(.{{0,{CONTEXT_CHARACTERS}}}))")

    def build_matches(segments: Column) -> Column:
        parts = arrays_zip(
            segments.alias("step"),
            exclusive_scan(
                transform(segments, lambda segment: length(segment)), add
            ).alias("offset"),
            regexp_extract_all(text, anchored_pattern, 1).alias("value"),
            regexp_extract_all(text, anchored_pattern, 2).alias("after"),
        )
        return when(
            size(segments) > 0, transform(parts, _build_match_struct)
        ).otherwise(array())

    return let(regexp_extract_all(text, anchored_pattern, 0), build_matches)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix sum or maximum of an array of non-negative integers, starting from 0."""

    def scan(items: Column, initial: Column) -> Column:
        def append_total(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(
            aggregate(items, array(initial).cast("array<int>"), append_total),
            1,
            size(items),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks,
            lambda chunk: aggregate(chunk, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(zip_with(chunks, scan(totals, lit(0)), scan))

    return let(let(values, _chunk_array), scan_chunks)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans (`start`/`end` structs sorted by start). Overlapping spans merge and use the first replacement."""
    return _rewrite_spans(
        text,
        spans,
        lambda span, prev_end: when(
            span["start"] >= prev_end, replacement(span)
        ).otherwise(""),
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each code point covered by the sorted spans with the `mask` character, preserving all offsets."""

    def build_mask(span: Column, prev_end: Column) -> Column:
        return repeat(lit(mask), span["end"] - greatest(span["start"], prev_end))

    return _rewrite_spans(text, spans, build_mask)


def _rewrite_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `replacement(span, prev_end)`, where `prev_end` is the maximum end of earlier spans."""

    def build_edit(span: Column, prev_end: Column) -> Column:
        stop = greatest(span["start"], prev_end)
        return struct(
            prev_end.alias("resume"),
            stop.alias("stop"),
            replacement(span, prev_end).alias("label"),
        )

    def rewrite_chunk(edits: Column) -> Column:
        offset = edits[0]["resume"]

        def apply_edits(segment: Column) -> Column:
            def apply_edit(edit: Column) -> Column:
                return concat(
                    segment.substr(
                        edit["resume"] - offset + 1, edit["stop"] - edit["resume"]
                    ),
                    edit["label"],
                )

            return array_join(transform(edits, apply_edit), "")

        return let(
            text.substr(offset + 1, element_at(edits, -1)["stop"] - offset), apply_edits
        )

    edits = zip_with(spans, exclusive_scan(spans["end"], greatest), build_edit)
    rewritten = array_join(transform(let(edits, _chunk_array), rewrite_chunk), "")
    tail = substr(text, array_max(spans["end"]) + 1)
    return when(size(spans) > 0, concat(rewritten, tail)).otherwise(text)


def _build_match_struct(part: Column) -> Column:
    gap = length(part["step"]) - length(part["value"])
    return struct(
        (part["offset"] + gap).alias("start"),
        (part["offset"] + length(part["step"])).alias("end"),
        part["value"].alias("value"),
        right(left(part["step"], gap), lit(CONTEXT_CHARACTERS)).alias("before"),
        part["after"].alias("after"),
    )


def _chunk_array(items: Column) -> Column:
    chunk_count = ceil(size(items) / _CHUNK).cast("int")
    return transform(
        array_repeat(lit(0), chunk_count),
        lambda _, index: F.slice(items, index * _CHUNK + 1, _CHUNK),
    )
