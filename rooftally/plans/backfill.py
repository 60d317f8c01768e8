"""Idempotent loads into a mart partitioned by run date: reloading a day overwrites it."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import DateType

from rooftally.functions.mart_rules import fits_mart
from rooftally.operators.cleaning import clean_listings, filter_cleaned
from rooftally.operators.days import list_run_dates
from rooftally.plans.load import ROW_QUARANTINE, unfit_rows
from rooftally.runtime import run_concurrently, materialize
from rooftally.schema import CLEAN_SCHEMA, LISTING_COLUMNS, extend_schema
from rooftally.sources.lake import Lake, format_run_date
from rooftally.sources.staged import read_staged, write_staged_day

DATED_MART = "mart_by_day"
DATED_SCHEMA = extend_schema(CLEAN_SCHEMA, run_date=DateType())

# A directory with one empty marker file per completed day.
PROGRESS_TABLE = "backfill_done"


def read_dated_mart(lake: Lake) -> DataFrame:
    """Read the listing columns and ``run_date`` from the date-partitioned mart."""
    return lake.dated_table(DATED_MART).read(DATED_SCHEMA)


def get_completed_days(lake: Lake) -> list[date]:
    """Return the days that a backfill has marked as complete."""
    return lake.days(PROGRESS_TABLE)


def run_backfill(
    lake: Lake,
    raw_df: DataFrame,
    first: date = date.min,
    last: date = date.max,
    stored_by_day: bool = False,
) -> list[date]:
    """Clean, stage and load the pending days of ``raw_df`` in a date range, and return them.

    A day is marked complete only after all its writes succeed, and each write overwrites that day's
    partition. A rerun after any failure therefore skips completed days and reprocesses the rest
    without creating duplicates. Days are independent and run concurrently. Unless ``stored_by_day``
    is set, multi-day input is first materialized by run date to avoid a full scan per day.
    """

    def backfill_day(day: date) -> None:
        process_day(lake, raw_df, day)
        lake.folder(PROGRESS_TABLE).write_note(format_run_date(day))

    completed = set(get_completed_days(lake))
    days = [
        day
        for day in list_run_dates(raw_df)
        if first <= day <= last and day not in completed
    ]
    if len(days) > 1 and not stored_by_day:
        pending_df = raw_df.filter(col("run_date").isin(days)).select(
            *LISTING_COLUMNS, "run_date"
        )
        raw_df = materialize(pending_df, partition_by=["run_date"])
    run_concurrently(lake.spark, (partial(backfill_day, day) for day in days))
    return days


def process_day(lake: Lake, raw_df: DataFrame, run_date: date) -> None:
    """Overwrite one day's staged, quarantine and mart partitions without marking it complete."""
    write_staged_day(
        lake, clean_listings(raw_df.filter(col("run_date") == run_date)), run_date
    )
    staged_df = read_staged(lake, [run_date])
    outputs = {
        ROW_QUARANTINE: unfit_rows(staged_df),
        DATED_MART: staged_df.filter(fits_mart()),
    }
    run_concurrently(
        lake.spark,
        (
            partial(lake.dated_table(name).replace_day, df, run_date)
            for name, df in outputs.items()
        ),
    )


def summarize_backfill(lake: Lake) -> DataFrame:
    """Count staged, loaded and rejected rows per completed day from the written tables."""
    staged_df = read_staged(lake, get_completed_days(lake))
    rejected_df = lake.dated_table(ROW_QUARANTINE).read(DATED_SCHEMA)
    load_stats_df = (
        read_dated_mart(lake)
        .groupBy("run_date")
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct("house_id").alias("houses_loaded"),
            count("maintenance_year").alias("dated_rows"),
            F.sum("population").alias("residents"),
        )
    )
    count_cols = [
        "rows_staged",
        "rows_loaded",
        "rows_rejected",
        "houses_loaded",
        "dated_rows",
    ]
    return (
        _count_rows_per_day(staged_df, "rows_staged")
        .join(load_stats_df, "run_date", "left")
        .join(_count_rows_per_day(rejected_df, "rows_rejected"), "run_date", "left")
        .fillna(0)
        .select("run_date", *count_cols, "residents")
    )


def is_late() -> Column:
    """Return a predicate matching raw rows that landed after their snapshot date."""
    return col("landed_at").cast("date") > col("run_date")


def replace_mart_days(lake: Lake, raw_df: DataFrame, days: Sequence[date]) -> None:
    """Overwrite only the partitions for ``days`` with the cleaned, valid rows of ``raw_df``."""
    days_df = raw_df.filter(col("run_date").isin(list(days))).select(
        *LISTING_COLUMNS, "run_date"
    )
    valid_df = filter_cleaned(clean_listings(days_df), fits_mart())
    lake.dated_table(DATED_MART).replace_days(valid_df, days)


def reload_late_days(
    lake: Lake, raw_df: DataFrame, since: date = date.min
) -> list[date]:
    """Reload and return the days that received late-arriving rows on or after ``since``."""
    late_df = raw_df.filter(is_late())
    if since > date.min:
        late_df = late_df.filter(col("landed_at").cast("date") >= since)
    days = list_run_dates(late_df)
    replace_mart_days(lake, raw_df, days)
    return days


def _count_rows_per_day(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("run_date").agg(count("*").alias(count_col))
