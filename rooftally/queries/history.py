"""Queries that track changes to the housing register across daily snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import history
from rooftally.operators.days import list_run_dates
from rooftally.plans.history import merge_into_history, publish_changes
from rooftally.plans.summaries import MartSummary
from rooftally.runtime import run_concurrently
from rooftally.sources.lake import Lake
from rooftally.sources.tables import read_table


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the change feed of added, removed and changed houses, and read it back."""
    staged_df = read_table(spark, tables_dir, "staged_listings")
    return publish_changes(Lake.scratch(spark, "changes"), staged_df)


def house_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the version history from earlier snapshots, then merge in the latest snapshot."""
    lake = Lake.scratch(spark, "versions")
    staged_df = read_table(spark, tables_dir, "staged_listings")
    run_dates = list_run_dates(staged_df)
    merge_into_history(lake, staged_df, run_dates[:-1])
    return merge_into_history(lake, staged_df, run_dates[-1:])


def snapshots_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct every daily snapshot using only the version history."""
    staged_df = read_table(spark, tables_dir, "staged_listings")
    run_dates = list_run_dates(staged_df)
    versions_df = merge_into_history(
        Lake.scratch(spark, "versions"), staged_df, run_dates
    )
    return history.snapshots_as_of(versions_df, run_dates)


def fill_from_earlier_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill each house's null year, area, population and company from earlier snapshots."""
    return history.fill_from_earlier_snapshots(
        read_table(spark, tables_dir, "staged_listings")
    )


def incremental_mart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add each staged snapshot to a stored mart summary and report on it as of each run date."""
    summary = MartSummary(Lake.scratch(spark, "summary"))
    staged_df = read_table(spark, tables_dir, "staged_listings")
    init_summary = partial(
        summary.start_from, read_table(spark, tables_dir, "mart_listings")
    )
    run_concurrently(
        spark,
        [
            init_summary,
            *(
                partial(summary.add_day, staged_df, d)
                for d in list_run_dates(staged_df)
            ),
        ],
    )
    return summary.report()
