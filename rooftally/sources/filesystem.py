"""Folder operations on any Hadoop file system configured for the session (HDFS, S3, local ...)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Intended only for metadata and small text files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including its scheme, which is consistent across nodes."""
        return self._system.makeQualified(self._location).toString()

    @property
    def mounted_path(self) -> str | None:
        """The operating system path, or None if the folder is in a store such as HDFS or S3."""
        scheme, _, path = self.qualified_path.partition(":")
        return path if scheme == "file" else None

    def setting(self, key: str) -> str | None:
        """Return a value from the file system's Hadoop configuration, or None if unset or empty."""
        return self._system.getConf().get(key) or None

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        children = self._system.listStatus(self._location)
        return sorted(
            children[index].getPath().getName() for index in range(len(children))
        )

    def size_bytes(self) -> int:
        """Return the total size of all files in the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str = "") -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = (self / f".{name}.{uuid.uuid4().hex}")._location
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, (self / name)._location):
            raise OSError(f"could not write {name} in {self.path}")

    def read_note(self, name: str) -> str:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._location)
