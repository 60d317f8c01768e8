"""Idempotent micro-batch sinks whose write cost scales with the batch rather than the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from rooftally.runtime import union_all
from rooftally.schema import extend_schema
from rooftally.sources.filesystem import Folder
from rooftally.sources.versioned import Version, VersionedTable


@dataclass(frozen=True)
class AppendSink:
    """A Parquet table partitioned by ``batch_id``; a replayed batch overwrites its partition."""

    folder: Folder
    partition_by: Sequence[str] = ()

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the ``batch_id`` partition with ``df`` and return the rows read back."""
        path = (self.folder / f"batch_id={batch_id}").path
        df.write.parquet(path, mode="overwrite", partitionBy=list(self.partition_by))
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def read(self, schema: StructType, before_batch: int | None = None) -> DataFrame:
        """Read the ``schema`` columns from all batches, or only those before ``before_batch``."""
        paths = [self.folder.path] if self.folder.exists() else []
        df = self.folder.spark.read.schema(
            extend_schema(schema, batch_id=LongType())
        ).parquet(*paths)
        if before_batch is not None:
            df = df.filter(col("batch_id") < before_batch)
        return df.select(*schema.names)


class UpsertSink:
    """A merge-on-read table of houses that supports upserts without a full rewrite per batch.

    ``merge_fn`` reduces rows to one per key, and must be associative and commutative. Each batch is
    reduced and stored as a separate part, and the parts are merged on read. Once there are
    ``max_parts``, the next batch compacts them into one.
    """

    def __init__(
        self,
        folder: Folder,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_parts: int = 8,
    ):
        self._table = VersionedTable(folder)
        self._merge = merge_fn
        self._max_parts = max_parts

    def add(self, df: DataFrame, batch_id: int) -> None:
        parts = self._parts()
        if parts and parts[0].facts["batch_id"] >= batch_id:
            return
        if 0 < len(parts) < self._max_parts:
            self._table.publish(self._merge(df), batch_id=batch_id, whole=False)
        else:
            all_rows = union_all([df, *(part.read() for part in parts)])
            self._table.publish(self._merge(all_rows), batch_id=batch_id, whole=True)
            # Retain the parts that were just compacted, since active readers may still use them.
            self._table.prune(keep=len(parts) + 1)

    def stored_rows(self) -> DataFrame:
        """Return the rows of all parts without merging, including superseded rows."""
        return union_all(part.read() for part in self._require_parts())

    def read(self, houses: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the ``house_id`` values in ``houses``."""
        parts = self._require_parts()
        df = union_all(part.read() for part in parts)
        if houses is not None:
            df = df.join(houses.select("house_id").distinct(), "house_id", "left_semi")
        return self._merge(df) if len(parts) > 1 else df

    def _parts(self) -> list[Version]:
        parts = []
        for version in self._table.versions():
            parts.append(version)
            if version.facts["whole"]:
                break
        return parts

    def _require_parts(self) -> list[Version]:
        if parts := self._parts():
            return parts
        raise FileNotFoundError(f"no batch has reached {self._table.folder.path} yet")
