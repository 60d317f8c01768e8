"""Versioned Parquet tables that stay readable during a full overwrite."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rooftally.sources.filesystem import Folder

_PREFIX = "version-"
_COMMIT_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Version:
    """A published table version, with the writer's commit metadata in ``facts``."""

    folder: Folder
    schema: StructType
    facts: dict[str, Any]

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)


@dataclass
class VersionedTable:
    """A table that writes each version to a new numbered folder, visible only once committed.

    An interrupted write therefore leaves the previous version current. The commit marker also
    stores metadata, such as the days covered, so that data and metadata change atomically.
    Concurrent writers are not supported.
    """

    folder: Folder
    _written: list[Folder] = field(default_factory=list)

    def versions(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for name in reversed(self._names()):
            folder = self.folder / name
            if (folder / _COMMIT_MARKER).exists():
                commit_info = json.loads(folder.read_note(_COMMIT_MARKER))
                yield Version(
                    folder,
                    StructType.fromJson(commit_info["schema"]),
                    commit_info["facts"],
                )

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def require_versions(self) -> Iterator[Version]:
        """Like ``versions``, but raise ``FileNotFoundError`` if there are none."""
        versions = self.versions()
        if latest := next(versions, None):
            return chain([latest], versions)
        raise FileNotFoundError(f"nothing has been published in {self.folder.path}")

    def read(self) -> DataFrame:
        """Read the latest version."""
        return next(self.require_versions()).read()

    def publish(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> Version:
        """Write and commit the next version.

        ``validate`` receives the written rows and may raise to abort the commit.
        """
        version_number = (
            max((int(name.removeprefix(_PREFIX)) for name in self._names()), default=0)
            + 1
        )
        version = Version(
            self.folder / f"{_PREFIX}{version_number:010d}", df.schema, metadata
        )
        df.write.parquet(version.folder.path, mode="errorifexists")
        if validate is not None:
            validate(version.read())
        commit_info = {"schema": df.schema.jsonValue(), "facts": metadata}
        version.folder.write_note(_COMMIT_MARKER, json.dumps(commit_info))
        self._written.append(version.folder)
        return version

    def prune(self, keep: int = 2) -> None:
        """Delete the versions published by this instance, except for the newest ``keep``.

        Versions from earlier runs are left to the storage retention policy.
        """
        while len(self._written) > keep:
            self._written.pop(0).remove()

    def _names(self) -> list[str]:
        return [name for name in self.folder.names() if name.startswith(_PREFIX)]
