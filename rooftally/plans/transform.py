"""The transform job: clean a day's landed files, stage the rows and publish the five reports."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from rooftally.operators import reports
from rooftally.operators.cleaning import clean_listings
from rooftally.plans.ingest import read_accepted
from rooftally.runtime import run_concurrently, materialize_with_metric, persisted
from rooftally.sources.lake import Lake
from rooftally.sources.raw import RAW_ENCODING
from rooftally.sources.staged import write_staged_days

REPORTS_FOLDER = "reports"


def run_transform(
    spark: SparkSession, root: str, run_date: date, encoding: str = RAW_ENCODING
) -> dict[str, DataFrame]:
    """Transform one day in the lake at ``root`` and return its five reports keyed by name.

    Rerunning a day overwrites its staged rows and reports without affecting other days.
    """
    report_dfs = transform_days(Lake(spark, root), [run_date], encoding)
    return {name: reports.sort_report(name, df) for name, df in report_dfs.items()}


def transform_days(
    lake: Lake, days: Sequence[date], encoding: str = RAW_ENCODING
) -> dict[str, DataFrame]:
    """Transform several days like ``run_transform``, parsing and cleaning the files only once."""
    accepted_df = read_accepted(lake, days, encoding).drop("file_path")
    with persisted(clean_listings(accepted_df)) as cleaned_df:
        report_dfs, _ = run_concurrently(
            lake.spark,
            [
                partial(publish_reports, lake, cleaned_df, days),
                partial(write_staged_days, lake, cleaned_df, days),
            ],
        )
    return report_dfs


def publish_reports(
    lake: Lake, cleaned_df: DataFrame, days: Sequence[date] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the five report tables' partitions for ``days`` (default: all in ``cleaned_df``).

    The listings are scanned once. Returns the reports keyed by name, read back from their tables.
    """
    summary_df, run_dates = materialize_with_metric(
        reports.digest(cleaned_df), collect_set("run_date")
    )
    days = list(run_dates) if days is None else days
    report_dfs = reports.build_daily_reports(summary_df)
    write_tasks = (
        partial(lake.dated_table(f"{REPORTS_FOLDER}/{name}").replace_days, df, days)
        for name, df in report_dfs.items()
    )
    return dict(zip(report_dfs, run_concurrently(lake.spark, write_tasks)))
