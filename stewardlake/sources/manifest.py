"""JSON manifests listing the data folders of each table in a store. Each commit writes a new version."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

from stewardlake.sources.filesystem import Folder


@dataclass(frozen=True)
class Part:
    """A data folder written by one replace, append, upsert or delete. Upserts and deletes set the `key` columns."""

    path: str
    action: str
    key: tuple[str, ...] = ()
    size: int = 0

    @property
    def adds_rows(self) -> bool:
        """Whether the part contains data rows. False for a delete, whose files contain only keys."""
        return self.action != "delete"


@dataclass(frozen=True)
class Table:
    """A table's schema, its parts from oldest to newest, and the path of the most recently ingested rows."""

    schema: StructType
    parts: tuple[Part, ...] = ()
    last_written: str | None = None

    @property
    def keyed_parts(self) -> int:
        """The number of upsert and delete parts to merge on read."""
        return sum(bool(part.key) for part in self.parts)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the tables after `version` commits, with the highest committed sequence number per step."""

    version: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    steps: Mapping[str, int] = field(default_factory=dict)

    def latest(self, folder: Folder) -> Manifest:
        """Return the folder's latest manifest, or this one if there are no newer commits."""

        def is_uncommitted(offset: int) -> bool:
            return not folder.has(_get_commit_path(self.version + offset))

        # Versions are contiguous, so use exponential search to avoid listing every commit of a long-running stream.
        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        num_new_commits = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        return (
            self.of_version(folder, self.version + num_new_commits)
            if num_new_commits
            else self
        )

    @staticmethod
    def of_version(folder: Folder, version: int) -> Manifest:
        """Load the manifest for the given commit version."""
        return _parse_manifest(folder.read_text(_get_commit_path(version)))

    def publish(self, folder: Folder) -> None:
        """Commit this manifest. Raises `FileExistsError` if another writer has already committed this version."""
        tables = {
            name: vars(table)
            | {
                "schema": table.schema.jsonValue(),
                "parts": [asdict(part) for part in table.parts],
            }
            for name, table in self.tables.items()
        }
        content = {"version": self.version, "tables": tables, "steps": self.steps}
        folder.publish_text(_get_commit_path(self.version), json.dumps(content))


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_manifest(text: str) -> Manifest:
    content = json.loads(text)
    tables = {
        name: Table(
            StructType.fromJson(table["schema"]),
            tuple(
                Part(**part | {"key": tuple(part["key"])}) for part in table["parts"]
            ),
            table.get("last_written"),
        )
        for name, table in content["tables"].items()
    }
    return Manifest(content["version"], tables, content["steps"])
