"""Folder operations on any Hadoop-compatible file system.

This module only handles paths and small metadata files; executors read and write all row data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def names(self, prefix: str) -> list[str]:
        """List entry names starting with ``prefix``, or return ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [name for name in names if name.startswith(prefix)]

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def modified_ms(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time. This is a no-op on object stores."""
        self._files.setTimes(self._path, epoch_ms, -1)

    def write_note(self, text: str) -> OwnedPath:
        """Create a small text file atomically by writing and renaming a temporary file."""
        tmp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(tmp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        tmp_file.move_to(self)
        return OwnedPath(self.spark, self.path)

    def read_note(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedPath(Location):
    """A file or folder created by this process. Only owned paths are ever deleted."""

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def discard_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class UniqueFolder(OwnedPath):
    """Creates a folder with a unique, UUID-suffixed name."""

    def __init__(self, parent: Location, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.make_folder()
