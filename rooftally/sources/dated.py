"""Parquet tables partitioned by run date and updated by overwriting entire partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from rooftally.sources.filesystem import Folder

_PARTITION_PREFIX = "run_date="


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``run_date``, readable by any job with ``spark.read.parquet``."""

    folder: Folder

    def days(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        names = (
            name for name in self.folder.names() if name.startswith(_PARTITION_PREFIX)
        )
        return [
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)) for name in names
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all partitions. If ``schema`` is provided, a missing table reads as empty."""
        spark = self.folder.spark
        if schema is None:
            return spark.read.parquet(self.folder.path)
        paths = [self.folder.path] if self.folder.exists() else []
        return spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def read_days(self, schema: StructType, run_dates: Sequence[date]) -> DataFrame:
        """Read the partitions for ``run_dates`` without listing files in other partitions."""
        paths = [
            self._day_folder(run_date).path
            for run_date in set(run_dates) & set(self.days())
        ]
        reader = self.folder.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace_day(self, df: DataFrame, run_date: date) -> None:
        """Overwrite one partition with ``df``. Different partitions can be written concurrently."""
        df.drop("run_date").write.parquet(
            self._day_folder(run_date).path, mode="overwrite"
        )

    def replace_days(self, df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for ``run_dates`` in a single job and read them back.

        Every row of ``df`` must belong to one of ``run_dates``. Other partitions are unchanged.
        """
        existing = set(run_dates) & set(self.days())
        metrics = Observation()
        output_df = (
            df.observe(metrics, collect_set("run_date").alias("days"))
            if existing
            else df
        )
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, mode="overwrite", partitionBy="run_date"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for run_date in existing and existing - set(metrics.get["days"]):
            self.replace_day(df.limit(0), run_date)
        return self.read_days(df.schema, run_dates)

    def _day_folder(self, run_date: date) -> Folder:
        return self.folder / f"{_PARTITION_PREFIX}{run_date.isoformat()}"
