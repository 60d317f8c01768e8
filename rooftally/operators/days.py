"""Snapshot calendar helpers. Run dates can have gaps, so the previous date must be looked up."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
)


def list_run_dates(snapshots: DataFrame) -> list[date]:
    """Collect the sorted distinct run dates. The list grows per day, not with data volume."""
    return sorted(
        row.run_date for row in snapshots.select("run_date").distinct().collect()
    )


def date_array(dates: Sequence[date]) -> Column:
    """Return ``dates`` as an array literal."""
    return lit([day.isoformat() for day in dates]).cast("array<date>")


def build_calendar(spark: SparkSession, run_dates: Sequence[date]) -> DataFrame:
    """Return ``run_date``, ``previous_run_date`` and ``next_run_date`` for sorted ``run_dates``.

    The result has one row per date, so it is always small enough to broadcast.
    """
    dates = date_array(run_dates)
    position = col("id").cast("int")
    return broadcast(
        spark.range(0, len(run_dates), numPartitions=1).select(
            get(dates, position).alias("run_date"),
            get(dates, position - 1).alias("previous_run_date"),
            get(dates, position + 1).alias("next_run_date"),
        )
    )


def compare_with_previous_snapshot(
    counts: DataFrame, run_dates: Sequence[date], *keys: str
) -> DataFrame:
    """Compare the ``rows`` count for each run date and key with the previous snapshot.

    Returns ``previous_rows`` and ``current_rows`` for every date except the first and every key
    present in either snapshot. An absent key has a count of zero.
    """
    calendar = build_calendar(counts.sparkSession, run_dates)
    zero = lit(0).cast("long")

    def build_entry(date_column: str, previous: Column, current: Column) -> Column:
        return struct(
            col(date_column).alias("day"), previous.alias("was"), current.alias("is")
        )

    entries = array(
        build_entry("run_date", zero, col("rows")),
        build_entry("next_run_date", col("rows"), zero),
    )
    return (
        counts.join(calendar, "run_date")
        .select(*keys, inline(entries))
        .groupBy(col("day").alias("run_date"), *keys)
        .agg(F.sum("was").alias("previous_rows"), F.sum("is").alias("current_rows"))
        .join(calendar, "run_date")
        .filter(isnotnull("previous_run_date"))
        .select("run_date", *keys, "previous_run_date", "previous_rows", "current_rows")
    )
