"""Parse delimited files consistently regardless of file size.

A quote opens a value only at the start of a field, and quotes inside a value are escaped by doubling. A record ends at
an unquoted LF, CRLF or CR; quoted line breaks are data and are preserved. Spark's built-in reader rewrites them, and
cannot split multiline files across tasks. Each file is therefore divided into *segments* of complete records, which are
all parsed with the same regex and `from_csv` call. File size only affects segment boundaries: a small file is a single
segment, while a large one is read line by line, in parallel and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    from_csv,
    lag,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stewardlake.operators.sizing import estimate_size_bytes, get_max_split_bytes
from stewardlake.session import materialize
from stewardlake.sources.formats import FileFormat

# Files up to this fraction of the split size are read into memory whole.
MAX_SPLITS_IN_ONE_TASK = 0.125

_SEGMENT_SCHEMA = "file bigint, split bigint, continues boolean, is_open boolean, is_first boolean, text binary"
_END = "end"
_BYTE_ORDER_MARK = chr(0xFEFF)


@dataclass(frozen=True)
class _RecordPatterns:
    """Java regular expressions for the record grammar. `separator` must already be regex-escaped."""

    separator: str

    @property
    def record(self) -> str:
        """Regex matching a non-blank record. An unterminated quoted value consumes the rest of the input."""
        field_pattern = rf'(?:"(?:[^"]++|"")*+"?+)?+[^{self.separator}\r\n]*+'
        unquoted_record_pattern = r'[^"\r\n]++(?!")'
        return rf"{unquoted_record_pattern}|(?=[^\r\n]){field_pattern}(?:{self.separator}{field_pattern})*+"

    def ends_inside(self, line: Column) -> Column:
        """Return whether a line that starts outside a quoted value ends inside one."""
        field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{self.separator}\r]*+'
        return ~line.rlike(
            rf"\A{field_pattern}(?:[{self.separator}\r]{field_pattern})*+\z"
        )


def read_as_text(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Read delimited files into string columns named by their shared header.

    A mismatched header, wrong field count or unterminated quote fails the job that reads the files.
    """
    schema = file_format.read(spark, paths).schema
    patterns = _RecordPatterns(f"\\x{{{ord(file_format.options['sep']):x}}}")
    files_df = spark.read.text(list(paths), wholetext=True)
    max_bytes = MAX_SPLITS_IN_ONE_TASK * get_max_split_bytes(spark)
    if estimate_size_bytes(files_df) <= max_bytes or not _has_file_over(
        spark, paths, max_bytes
    ):
        segments_df = files_df.select(
            lit(True).alias("is_first"), col("value").alias("text")
        )
    else:
        segments_df = _build_segments(
            spark.read.text(list(paths), lineSep="\n"), patterns
        )

    # Append a sentinel record. If it is not matched as a separate record, a quote is unterminated.
    text = when(col("is_first"), ltrim("text", lit(_BYTE_ORDER_MARK))).otherwise(
        col("text")
    )
    with_sentinel = concat(text, lit(f"\n{_END}"))
    records_df = segments_df.select(
        "is_first",
        regexp_extract_all(with_sentinel, lit(patterns.record), 0).alias("records"),
    )
    is_closed = element_at("records", -1) == _END
    quote_error = raise_error(f"A quoted value in {', '.join(paths)} is never closed")
    records = when(is_closed, F.slice("records", 1, F.size("records") - 1)).otherwise(
        quote_error
    )
    fields = from_csv("col", schema.toDDL(), {**file_format.options, "lineSep": "\n"})
    parsed_df = records_df.select("is_first", posexplode_outer(records)).filter(
        "pos >= 0"
    )
    # Exploding a single-element array stops Catalyst from inlining `from_csv` into downstream filters.
    parsed_df = parsed_df.select(
        expr("is_first AND pos = 0 AS is_header"),
        explode(array(fields)).alias("fields"),
    )
    header_error = raise_error(
        f"Not every file in {', '.join(paths)} has the header {schema.names}"
    )
    is_data = when(~col("is_header"), True).when(
        array("fields.*") == lit(schema.names), False
    )
    return parsed_df.filter(is_data.otherwise(header_error)).select("fields.*")


def _has_file_over(spark: SparkSession, paths: Sequence[str], size: float) -> bool:
    return (
        not spark.read.format("binaryFile")
        .load(list(paths))
        .filter(col("length") > size)
        .isEmpty()
    )


def _build_segments(raw_lines_df: DataFrame, patterns: _RecordPatterns) -> DataFrame:
    """Group lines into segments of complete records.

    A first pass finds the splits that start inside a quoted value; only records spanning those boundaries are shuffled.
    """
    line = col("value")
    has_quote = col("value").contains('"')
    lines_df = raw_lines_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        line.cast("binary").alias("text"),
        (has_quote & patterns.ends_inside(line)).alias("from_outside"),
        (~has_quote | patterns.ends_inside(concat(lit('"'), line))).alias(
            "from_inside"
        ),
    )
    continuation_splits_df = materialize(_find_splits_starting_in_quotes(lines_df))
    if continuation_splits_df.isEmpty():
        segments_df = lines_df.withColumn("continues", lit(False)).mapInArrow(
            _join_lines_into_segments, _SEGMENT_SCHEMA
        )
        return segments_df.selectExpr("is_first", "string(text) AS text")

    # Broadcast because a shuffle would lose line order. This takes at most 17 bytes per split, or 14 MB for 100 TB.
    lines_df = lines_df.join(
        broadcast(continuation_splits_df), ["file", "split"], "left"
    ).fillna({"continues": False})
    segments_df = materialize(
        lines_df.mapInArrow(_join_lines_into_segments, _SEGMENT_SCHEMA)
    ).withColumn("text", col("text").cast("string"))
    file_window = Window.partitionBy("file").orderBy("split", desc("continues"))
    text = array_join(sort_array(collect_list(struct("split", "text")))["text"], "\n")
    reassembled_df = (
        segments_df.filter("continues OR is_open")
        .withColumn("record", count_if(~col("continues")).over(file_window))
        .groupBy("file", "record")
        .agg(bool_or("is_first").alias("is_first"), text.alias("text"))
        .select("is_first", "text")
    )
    return (
        segments_df.filter("NOT continues AND NOT is_open")
        .select("is_first", "text")
        .union(reassembled_df)
    )


def _find_splits_starting_in_quotes(lines_df: DataFrame) -> DataFrame:
    """Return the splits that start inside a quoted value.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. These transitions compose, so the
    same holds for a split and for consecutive splits.
    """
    resets_state = expr("from_outside = from_inside")
    toggles_state = expr("from_outside AND NOT from_inside")
    numbered_df = lines_df.withColumn("line", monotonically_increasing_id())
    splits_df = numbered_df.groupBy("file", "split").agg(
        F.max(
            when(resets_state, 2 * col("line") + col("from_outside").cast("int"))
        ).alias("settled"),
        collect_list(when(toggles_state, 2 * col("line"))).alias("flips"),
    )
    toggle_count = expr(
        "coalesce(settled % 2, 0) + size(filter(flips, flip -> flip > coalesce(settled, -1)))"
    )
    file_window = Window.partitionBy("file").orderBy("split")
    runs_df = splits_df.select(
        "file",
        "split",
        toggle_count.alias("turns"),
        count("settled").over(file_window).alias("run"),
    )
    end_states_df = runs_df.withColumn(
        "inside",
        F.sum("turns").over(Window.partitionBy("file", "run").orderBy("split")) % 2
        == 1,
    )
    return end_states_df.select(
        "file", "split", lag("inside").over(file_window).alias("continues")
    ).filter("continues")


def _join_lines_into_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's lines into segments, emitting partial records at either split boundary separately."""
    split_key, buffer, in_quotes, is_continuation, is_first = (
        None,
        [],
        False,
        False,
        False,
    )

    def flush_segment() -> pa.RecordBatch:
        nonlocal buffer, is_continuation, is_first
        flags = {
            "continues": is_continuation,
            "is_open": in_quotes,
            "is_first": is_first,
        }
        segment = {
            "file": split_key[0],
            "split": split_key[1],
            **flags,
            "text": b"\n".join(buffer),
        }
        buffer, is_continuation, is_first = [], False, False
        return pa.RecordBatch.from_pylist([segment])

    for batch in _slice_batches_by_split(batches):
        first_row = batch[:1].to_pylist()[0]
        if split_key != (first_row["file"], first_row["split"]):
            if buffer:
                yield flush_segment()
            split_key, is_first = (first_row["file"], first_row["split"]), first_row[
                "split"
            ] == 0
            in_quotes = is_continuation = first_row["continues"]
        quote_states = _compute_quote_states(batch, in_quotes)
        record_ends = np.flatnonzero(~quote_states) + 1
        lines, start = batch["text"].to_numpy(zero_copy_only=False).tolist(), 0
        for end in sorted({*record_ends[:1], *record_ends[-1:]}):
            buffer, in_quotes, start = buffer + lines[start:end], False, end
            yield flush_segment()
        buffer, in_quotes = buffer + lines[start:], bool(quote_states[-1])
    if buffer:
        yield flush_segment()


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = sorted(
            {
                end
                for key in ("file", "split")
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
        )
        yield from (batch[start:end] for start, end in zip([0, *ends], ends))


def _compute_quote_states(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted value, given the initial quote state."""
    from_outside, from_inside = (
        np.append(starts_in_quotes, batch[name])
        for name in ("from_outside", "from_inside")
    )
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(from_outside)), 0)
    )
    toggle_counts = np.cumsum(from_outside & ~from_inside)
    return (
        from_outside[last_reset_idx]
        ^ ((toggle_counts - toggle_counts[last_reset_idx]) % 2 == 1)
    )[1:]
