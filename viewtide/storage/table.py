"""Versioned Parquet tables with exactly-once updates per micro-batch.

Each update is written to a new directory, then committed by renaming a small manifest into
``_versions``. The manifest lists the table's current data directories and the applied batch. A job
that fails before the commit leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtide.storage.folders import OwnedPath, UniqueFolder, Location

_MANIFEST_PREFIX = "version-"
_DATA_DIR = "data"
# Retain a replaced directory for this many more commits, as readers may still be scanning it.
_READER_GRACE = 10


class BatchId(NamedTuple):
    """Identifies a micro-batch of a stream. The ID is stable across retries."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table at ``path``, stored as numbered parts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._versions = self._root / "_versions"
        self._current = self._load_current()
        self._written: dict[UniqueFolder, int] = {}
        self._written_notes: deque[OwnedPath] = deque()

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed atomically with the data."""
        return self._current.notes

    @property
    def parts(self) -> list[int]:
        return sorted(map(int, self._current.folders))

    def has_applied(self, batch_id: BatchId) -> bool:
        return batch_id.number <= self._current.last_batches.get(batch_id.stream, -1)

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to ``parts``."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self._root.path}")
        selected_parts = self.parts if parts is None else parts
        paths = [
            f"{self._root.path}/{self._current.folders[str(part)]}"
            for part in selected_parts
        ]
        return self._spark.read.schema(
            StructType.fromJson(self._current.schema)
        ).parquet(*paths)

    def plus(self, rows: DataFrame, parts: Collection[int] | None = None) -> DataFrame:
        """Union ``rows`` with any stored rows, optionally limited to ``parts``."""
        selected_parts = self.parts if parts is None else parts
        return rows.unionByName(self.read(selected_parts)) if selected_parts else rows

    def replace(self, rows: DataFrame, batch_id: BatchId, **notes: Any) -> None:
        """Overwrite the whole table with ``rows``."""
        self.put(rows, 0, self.parts, batch_id, **notes)

    def put(
        self,
        rows: DataFrame,
        part: int,
        parts_to_drop: Collection[int],
        batch_id: BatchId,
        **notes: Any,
    ) -> None:
        """Write ``rows`` as ``part`` and drop ``parts_to_drop``, leaving other parts unchanged."""
        folder = UniqueFolder(self._root, _DATA_DIR)
        rows.write.mode("append").parquet(folder.path)
        folders = self._current.folders
        retained_folders = {
            key: name for key, name in folders.items() if int(key) not in parts_to_drop
        }
        version = _Version(
            number=self._current.number + 1,
            schema=rows.schema.jsonValue(),
            folders=retained_folders | {str(part): folder.name},
            last_batches=self._current.last_batches | dict([batch_id]),
            notes=notes,
        )
        manifest = self._versions / f"{_MANIFEST_PREFIX}{version.number}"
        self._written_notes.append(manifest.write_note(json.dumps(asdict(version))))
        self._current = version
        self._written[folder] = version.number
        self._discard_own_old_versions()

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories from old versions and failed runs, for cleanup."""
        unused = set(self._root.names(f"{_DATA_DIR}-")) - set(
            self._current.folders.values()
        )
        return sorted(f"{self._root.path}/{name}" for name in unused)

    def _load_current(self) -> _Version:
        versions = [
            int(name.removeprefix(_MANIFEST_PREFIX))
            for name in self._versions.names(_MANIFEST_PREFIX)
        ]
        if not versions:
            return _Version()
        return _Version(
            **json.loads(
                (self._versions / f"{_MANIFEST_PREFIX}{max(versions)}").read_note()
            )
        )

    def _discard_own_old_versions(self) -> None:
        """Delete this writer's expired versions to bound storage. Earlier runs' files are kept."""
        if len(self._written_notes) > _READER_GRACE:
            self._written_notes.popleft().discard()
        for folder, last_used_version in list(self._written.items()):
            if folder.name in self._current.folders.values():
                self._written[folder] = self._current.number
            elif self._current.number - last_used_version > _READER_GRACE:
                folder.discard()
                del self._written[folder]
