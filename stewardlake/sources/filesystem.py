"""File operations for any file system Spark supports. Existing files are never modified in place."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


def generate_staging_name() -> str:
    """Return a unique relative staging path that Spark's readers ignore."""
    return f"_drafts/{uuid.uuid4().hex}"


def resolve_task_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.path` (shared mount, HDFS, S3, GCS or Azure) to a PyArrow file system and path for tasks."""
    # Hadoop does not URL-encode spaces or percent signs in paths, and uses the s3a scheme for S3.
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(self._settings)
        self.path: str = self._files.makeQualified(root_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the full path of a file or subfolder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(subfolder))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def is_empty_parquet(self) -> bool:
        """Return whether this is Spark's output for an empty DataFrame: one Parquet file with no row groups."""
        part_files = self._files.globStatus(self._entry("part-*.parquet"))
        if part_files is None or len(part_files) != 1:
            return False
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            reader.readFooter(self._settings, part_files[0].getPath())
            .getBlocks()
            .isEmpty()
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raises `FileExistsError` if it already exists."""
        staging_name = generate_staging_name()
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or subfolder to its final name. Raises `FileExistsError` if the target exists."""
        target_path = self._entry(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._entry(staging_name), target_path
        ):
            raise FileExistsError(self.child(name))

    def supersede(self, staging_name: str, name: str) -> None:
        """Replace a subfolder with a staged one, archiving the previous version under `SUPERSEDED`.

        Readers never see a partial version, but the subfolder is missing between the two renames.
        """
        if self.has(name):
            self.publish(name, f"{SUPERSEDED}/{name}-{uuid.uuid4().hex}")
        self.publish(staging_name, name)

    def copy_in(self, source: str, name: str) -> None:
        """Copy a small file or folder, possibly from another file system, to a new entry."""
        source_path = self._hadoop_path(source)
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            source_path.getFileSystem(self._settings),
            source_path,
            self._files,
            self._entry(name),
            False,
            False,
            self._settings,
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        try:
            yield self.child(name)
        finally:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
