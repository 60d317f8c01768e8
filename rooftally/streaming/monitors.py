"""Streaming aggregations, kept in Spark's state store and published after each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
)

from rooftally.operators.cleaning import clean_columns
from rooftally.operators.reports import area_desc_key, area_asc_key
from rooftally.sources.lake import Lake
from rooftally.sources.versioned import VersionedTable
from rooftally.streaming.job import StreamJob

# A monitor has only a few rows per day, and each state partition writes a checkpoint file per batch.
# Use few partitions, regardless of the session's setting for large shuffles.
STATE_PARTITIONS = 4


class Monitor(StreamJob):
    """Base class for small streaming aggregations. Only partial aggregates are shuffled."""

    output_mode = "complete"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._table = VersionedTable(self.folder / "report")

    def settings(self) -> dict[str, int]:
        return {"spark.sql.shuffle.partitions": STATE_PARTITIONS}

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.publish(batch_df, batch_id=batch_id)
        self._table.prune()

    def read(self) -> DataFrame:
        return self._table.read()


class RegionReports(Monitor):
    """Reports listing count, mean year, and smallest and largest house per snapshot and region."""

    name = "region_reports"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_columns(
                stream_df.filter(isnotnull("region")), "maintenance_year", "square"
            )
            .groupBy("run_date", "region")
            .agg(
                count("*").alias("objects_count"),
                F.round(avg("maintenance_year"), 2).alias("mean_year"),
                F.min(area_asc_key())["address"].alias("house_with_min_square"),
                F.min(area_desc_key())["address"].alias("house_with_max_square"),
            )
        )


class ArrivalQuality(Monitor):
    """Counts total rows, late rows, and rows without an id or a parseable area per landing hour."""

    name = "arrival_quality"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        landed_date = col("landed_at").cast("date")
        days_late = greatest(datediff(landed_date, "run_date"), lit(0))
        return (
            clean_columns(stream_df, "square")
            .groupBy(
                landed_date.alias("landed_date"), hour("landed_at").alias("landed_hour")
            )
            .agg(
                count("*").alias("row_count"),
                count_if(days_late > 0).alias("late_rows"),
                F.max(days_late).alias("max_days_late"),
                count_if(isnull("house_id")).alias("rows_without_id"),
                count_if(isnull("square")).alias("rows_without_square"),
            )
        )
