"""Mart maintenance: compact duplicate rows and maintain a table with one current row per house."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from rooftally.functions.mart_rules import fits_mart
from rooftally.functions.measures import sum_or_zero
from rooftally.functions.rows import fingerprint
from rooftally.operators.dedup import count_copies, deduplicate_houses
from rooftally.plans.load import ROW_QUARANTINE, unfit_rows
from rooftally.runtime import run_concurrently, union_all
from rooftally.schema import ATTRIBUTE_COLUMNS, LISTING_COLUMNS
from rooftally.sources.lake import Lake
from rooftally.sources.mart import clustered_by_house

COMPACTED_MART = "mart_compacted"
CURRENT_HOUSES = "mart_current"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table fails row count reconciliation against its source."""


def compact_mart(lake: Lake, mart: DataFrame) -> DataFrame:
    """Publish the mart's distinct rows with their ``copies`` count, ordered by house ID.

    The new version is committed only after verifying that ``copies`` sums to the mart's row count.
    The mart and the previous compacted version remain readable throughout.
    """

    def validate_row_count(written_df: DataFrame) -> None:
        actual_count, expected_count = run_concurrently(
            lake.spark,
            [lambda: written_df.select(sum_or_zero("copies")).first()[0], mart.count],
        )
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"the compacted mart accounts for {actual_count} of {expected_count} rows"
            )

    compacted_df = clustered_by_house(count_copies(mart))
    return (
        lake.versioned_table(COMPACTED_MART)
        .publish(compacted_df, validate_row_count)
        .read()
    )


class CurrentHousesTable:
    """A table of each house's latest valid row by run date; the highest attribute values break ties.

    Merges are idempotent and can run in any date order. An interrupted merge never leaves the
    table partially updated.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._table = lake.versioned_table(CURRENT_HOUSES)

    def start_from(self, mart: DataFrame) -> None:
        """Initialize the table with each house's highest-sorting mart row, unless it already exists."""
        if self._table.latest() is None:
            tracking_columns = {
                "last_run_date": lit(None).cast("date"),
                "origin": fingerprint(),
            }
            self._table.publish(deduplicate_houses(mart).withColumns(tracking_columns))

    def merge_day(self, staged_df: DataFrame, run_date: date) -> None:
        """Upsert the valid rows for ``run_date`` and quarantine rows that fail mart validation."""
        daily_df = staged_df.filter(col("run_date") == run_date).select(
            *LISTING_COLUMNS
        )
        incoming_df = daily_df.filter(fits_mart()).withColumns(
            {"last_run_date": lit(run_date), "origin": lit(None).cast("binary")}
        )
        current_version = self._table.latest()
        latest_record = F.max(struct("last_run_date", *ATTRIBUTE_COLUMNS))
        merged_df = (
            union_all(
                [incoming_df, current_version.read()]
                if current_version
                else [incoming_df]
            )
            .groupBy("house_id")
            .agg(latest_record.alias("newest"), F.max("origin").alias("origin"))
            .select("house_id", "newest.*", "origin")
        )
        quarantine_table = self._lake.dated_table(ROW_QUARANTINE)
        run_concurrently(
            self._lake.spark,
            [
                lambda: self._table.publish(merged_df),
                lambda: quarantine_table.replace_day(unfit_rows(daily_df), run_date),
            ],
        )
        self._table.prune()

    def read(self) -> DataFrame:
        """Return each house with ``last_run_date`` and its change ``status`` since the initial load."""
        status = (
            when(isnull("origin"), "inserted")
            .when(col("origin") != fingerprint(), "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *LISTING_COLUMNS, "last_run_date", status.alias("status")
        )
