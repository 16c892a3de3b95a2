"""Read and write a corpus's token ids as Simple-8b files, sorted by ascending document id.

A folder contains `data/*.s8b` and a Parquet `manifest` listing each file with its offset in the global token sequence.
Each task attempt writes unique file names and the manifest is committed last, so orphaned files from a lost executor
are never read. Tasks access the folder through `pyarrow.fs`: HDFS, S3, GCS or a shared mount.

A file consists of the 8-byte `MAGIC`, the element count of each of the `SECTIONS` as 64-bit integers, and then the
sections themselves. All numbers are little-endian and aligned, so a training job can memory-map the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from stewardlake.llm.arrays import RaggedArray, lengths_to_offsets, slice_by_size
from stewardlake.llm.chunks import ChunkCache
from stewardlake.llm.runtime import (
    Columns,
    split_batches,
    map_batches,
    save,
    share,
    sanitize_text,
)
from stewardlake.llm.simple8b import PackedIds, pack, unpack
from stewardlake.operators.ordering import Sequences
from stewardlake.operators.sizing import get_shuffle_task_count
from stewardlake.sources.filesystem import (
    Folder,
    generate_staging_name,
    resolve_task_filesystem,
)

MAGIC = b"S8BTOK01"
SECTIONS = {
    "doc_ids": "<i8",
    "doc_offsets": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "table": "<u4",
    "escapes": "<u4",
    "escape_offsets": "<u4",
    "id_is_null": "?",
}
IDS_PER_FILE = 4 << 20

_IDS_PER_READ = 1 << 20
_CHUNKS_PER_CALL = 256
_PROBE_TEXT = "It's  a Probe,\n\n\tof 12 3 wörds . "

Encoder = Callable[[pa.Array], RaggedArray]


class TokenFile(NamedTuple):
    """The contents of one file. Document `i` has the token ids from `doc_offsets[i]` up to `doc_offsets[i + 1]`."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    ids: PackedIds

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        """Parse the sections as views of `data`. Raise ValueError if it is truncated or in another format."""
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a Simple-8b token file")
        counts = np.frombuffer(data, "<i8", len(SECTIONS), len(MAGIC))
        sections, offset = {}, len(MAGIC) + counts.nbytes
        for (name, dtype), count in zip(SECTIONS.items(), counts):
            sections[name] = np.frombuffer(data, dtype, count, offset)
            offset += sections[name].nbytes
        doc_ids = pa.array(sections.pop("doc_ids"), mask=sections.pop("id_is_null"))
        return cls(doc_ids, sections.pop("doc_offsets"), PackedIds(**sections))

    def to_bytes(self) -> bytes:
        """Serialize to the on-disk format."""
        sections = self.ids._asdict() | {
            "doc_ids": self.doc_ids.fill_null(0).to_numpy(),
            "doc_offsets": self.doc_offsets,
            "id_is_null": self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        }
        counts = np.array([len(sections[name]) for name in SECTIONS], "<i8")
        return b"".join(
            [
                MAGIC,
                counts,
                *(
                    np.ascontiguousarray(sections[name], SECTIONS[name])
                    for name in SECTIONS
                ),
            ]
        )

    def documents(self, doc_slice: slice) -> RaggedArray:
        """Decode the token ids of a contiguous range of documents."""
        offsets = self.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        return RaggedArray(
            unpack(self.ids, int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )


class TokenizerFile:
    """An encoder loaded from a local `tokenizers` JSON file. It adds no special tokens.

    Set `drops_white_space` if the tokenizer encodes words independently; each distinct word is then encoded only once.
    """

    def __init__(self, path: str, *, drops_white_space: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = ChunkCache("<u4") if drops_white_space else None
        if drops_white_space:
            whole_text = self._encode_whole([_PROBE_TEXT])
            by_word = self._encode_whole(_PROBE_TEXT.split())
            if not np.array_equal(whole_text.values, by_word.values):
                raise ValueError(f"The ids of {path} depend on white space")

    def __call__(self, texts: pa.Array) -> RaggedArray:
        return (
            self._memo.translate(texts, self._encode_chunks)
            if self._memo
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        rows = [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in texts
        ]
        return RaggedArray(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            words = [
                chunk.lstrip(" \n")
                for chunk in chunks[start : start + _CHUNKS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a folder that does not yet have a manifest.

    Null or empty text produces only `end_id`. Null keys sort first, equal keys are ordered by text hash, and duplicate
    rows are preserved. Each file holds at most `ids_per_file` ids, or a single document that exceeds that limit.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.has("manifest"):
        raise FileExistsError(target.child("manifest"))
    shared_encoder = share(spark, encoder)
    data_folder = target.child("data")

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = shared_encoder.value(batch["text"])
        terminated = RaggedArray(
            np.insert(ids.astype("<u4"), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )
        return batch.drop_columns("text").append_column("ids", terminated.to_binary())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = resolve_task_filesystem(data_folder)
        for file_index, batch in enumerate(
            _rebatch_by_file(
                map(encode_batch, split_batches(batches, "text")), ids_per_file
            )
        ):
            ids = RaggedArray.from_binary(batch["ids"], "<u4")
            partition_id = batch["task"][0].as_py()
            file_name = f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex}.s8b"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                size = stream.write(
                    TokenFile(batch["doc_id"], ids.offsets, pack(ids.values)).to_bytes()
                )
            yield [file_name], [len(batch)], [len(ids.values)], [size]

    sort_keys = ("doc_id", xxhash64("text"))
    df = documents.select(
        col(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    # Break ties by source partition id so that heavily duplicated rows can be spread across several tasks.
    ordered = df.withColumn("task", spark_partition_id()).orderBy(*sort_keys, "task")
    ordered = ordered.withColumn("task", spark_partition_id())
    file_stats = save(
        map_batches(
            ordered,
            "file string, n_documents bigint, n_tokens bigint, n_bytes bigint",
            write_partition,
        )
    )
    sequence = Sequences.of(
        file_stats.withColumn("corpus", lit(0)), ["corpus"], ["file"]
    )
    manifest = sequence.with_preceding(sums={"start": col("n_tokens")}).rows.drop(
        "corpus"
    )
    manifest.write.parquet(target.child(staging_name := generate_staging_name()))
    target.publish(staging_name, "manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset), `n_tokens` and `token_ids`.

    `token_ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, folder)
    data_folder = source.child("data")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = resolve_task_filesystem(data_folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                file = TokenFile.from_bytes(stream.read())
            for doc_slice in slice_by_size(np.diff(file.doc_offsets), _IDS_PER_READ):
                ids = file.documents(doc_slice)
                yield file.doc_ids[doc_slice], entry["start"] + file.doc_offsets[
                    doc_slice
                ], ids.lengths, ids.to_binary()

    manifest = spark.read.parquet(source.child("manifest")).select("file", "start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(
        manifest.repartition(get_shuffle_task_count(spark), "file"),
        schema,
        read_partition,
    )


def _rebatch_by_file(
    batches: Iterable[pa.RecordBatch], ids_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into one batch per output file, preserving order."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        *full_slices, remainder = slice_by_size(
            RaggedArray.from_binary(buffer["ids"], "<u4").lengths, ids_per_file
        )
        yield from (buffer[doc_slice] for doc_slice in full_slices)
        buffer = buffer[remainder]
    if buffer:
        yield buffer
