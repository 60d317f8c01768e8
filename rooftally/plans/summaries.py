"""Pre-aggregated summary tables for querying across days without rescanning the source data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, when
from pyspark.sql.types import StructType

from rooftally.functions.mart_rules import fits_mart
from rooftally.functions.measures import is_finite
from rooftally.operators import sketches
from rooftally.operators.days import date_array, list_run_dates
from rooftally.operators.years import mean_year, median_year
from rooftally.runtime import union_all
from rooftally.sources.lake import Lake

MART_SUMMARY = "summaries/mart"
HOUSE_SKETCHES = "summaries/house_sketches"

_DAILY_SUMMARY_SCHEMA = (
    "run_date date, region string, maintenance_year int, rows bigint, max_square double"
)
_DAILY_SKETCH_SCHEMA = "run_date date, region string, row_count bigint, sketch binary"


class MartSummary:
    """Incremental regional statistics for the mart, stored as one year histogram per loaded day.

    Each histogram overwrites its day's partition, so no day is double-counted and days can be
    added in any order or concurrently.
    """

    def __init__(self, lake: Lake):
        self._start = lake.versioned_table(f"{MART_SUMMARY}/start")
        self._days = lake.dated_table(f"{MART_SUMMARY}/days")

    def start_from(self, mart_df: DataFrame) -> None:
        """Write a baseline summary of the mart before the first day, unless one already exists."""
        if self._start.latest() is None:
            self._start.publish(_summarize(mart_df))

    def add_day(self, staged_df: DataFrame, run_date: date) -> None:
        """Aggregate and store one day's valid rows without reading any other data."""
        valid_df = staged_df.filter((col("run_date") == run_date) & fits_mart())
        self._days.replace_day(_summarize(valid_df), run_date)

    def report(self) -> DataFrame:
        """Return cumulative row count, mean and median year, and max finite area per day/region."""
        summary_dfs = [self._days.read(StructType.fromDDL(_DAILY_SUMMARY_SCHEMA))]
        if baseline := self._start.latest():
            summary_dfs.append(baseline.read())
        # The baseline's null date sorts first. Each running total is valid until the next update.
        cumulative_window = Window.partitionBy("region", "maintenance_year").orderBy(
            "run_date"
        )
        running_totals_df = union_all(summary_dfs).select(
            "region",
            "maintenance_year",
            F.sum("rows").over(cumulative_window).alias("rows"),
            F.max("max_square").over(cumulative_window).alias("max_square"),
            col("run_date").alias("since"),
            lead("run_date").over(cumulative_window).alias("until"),
        )
        return (
            running_totals_df.withColumn(
                "run_date", explode(date_array(self._days.days()))
            )
            .filter(
                "(since IS NULL OR since <= run_date) AND (until IS NULL OR run_date < until)"
            )
            .groupBy("run_date", "region")
            .agg(
                F.sum("rows").alias("objects_count"),
                mean_year(),
                median_year(),
                F.max("max_square").alias("max_square"),
            )
        )


def store_house_sketches(
    lake: Lake, listings: DataFrame, days: Sequence[date] | None = None
) -> None:
    """Store a sketch of the house ids per region for each of ``days`` (default: all)."""
    days = list_run_dates(listings) if days is None else days
    days_df = listings.filter(col("run_date").isin(list(days)))
    lake.dated_table(HOUSE_SKETCHES).replace_days(
        sketches.house_sketches(days_df), days
    )


def estimate_distinct_houses(
    lake: Lake, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Estimate distinct houses per region over a date range using only the stored sketches."""
    sketches_df = lake.dated_table(HOUSE_SKETCHES).read(
        StructType.fromDDL(_DAILY_SKETCH_SCHEMA)
    )
    if first is not None:
        sketches_df = sketches_df.filter(col("run_date") >= first)
    if last is not None:
        sketches_df = sketches_df.filter(col("run_date") <= last)
    return sketches.distinct_houses_by_day(sketches_df)


def _summarize(listings: DataFrame) -> DataFrame:
    return listings.groupBy("region", "maintenance_year").agg(
        count("*").alias("rows"),
        F.max(when(is_finite("square"), col("square"))).alias("max_square"),
    )
