"""Directory layout of the data lake.

::

    raw/yyyymmdd/NAME.csv        source files, never modified or moved
    stg/yyyymmdd/part-*.csv      cleaned rows for the run date
    NAME/run_date=yyyy-mm-dd/    date-partitioned Parquet tables: reports, quarantines, manifests ...
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    lit,
    make_date,
    regexp_replace,
    replace,
    substring,
    url_decode,
    when,
)

from rooftally.runtime import make_workspace_path
from rooftally.sources.dated import DatePartitionedTable
from rooftally.sources.filesystem import Folder
from rooftally.sources.versioned import VersionedTable

RAW_ZONE = "raw"
STAGED_ZONE = "stg"


@dataclass(frozen=True)
class Lake:
    """A data lake root on any file system accessible to the session."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Lake":
        """Return a new, empty lake under the session's shared folder."""
        return cls(spark, make_workspace_path(spark, prefix))

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.root) / name

    def day_folder(self, zone: str, run_date: date) -> Folder:
        return self.folder(zone) / format_run_date(run_date)

    def days(self, zone: str) -> list[date]:
        """Return the run dates present in ``zone`` in ascending order."""
        names = self.folder(zone).names()
        return [
            date.fromisoformat(name) for name in names if re.fullmatch("[0-9]{8}", name)
        ]

    def dated_table(self, name: str) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder(name))

    def versioned_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.folder(name))


def format_run_date(run_date: date) -> str:
    """Format a run date as ``yyyymmdd`` for use in paths."""
    return run_date.isoformat().replace("-", "")


def file_location(zone: Folder) -> Column:
    """Return the input file's path relative to ``zone``: ``yyyymmdd/NAME``."""
    depth = len(re.findall("[^/]+", zone.qualified_path))
    encoded = regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias("location")


def parse_run_date(location: Column | str) -> Column:
    """Parse the run date from a zone-relative path such as ``yyyymmdd/NAME``."""
    year, month, day = (
        substring(location, *span).cast("int") for span in ((1, 4), (5, 2), (7, 2))
    )
    return make_date(year, month, day).alias("run_date")
