"""Change detection and version history (SCD Type 2) for houses across full snapshots.

Each house is first deduplicated to its maximum row per run date, so a window partitioned by house
contains at most one row per snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    equal_null,
    explode,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from rooftally.functions.rows import concat_matching_names
from rooftally.operators.days import build_calendar, date_array
from rooftally.operators.dedup import select_max_row_per_key, deduplicate_houses
from rooftally.runtime import union_all
from rooftally.schema import ATTRIBUTE_COLUMNS, DIRTY_COLUMNS, LISTING_COLUMNS

# Maximum number of run dates pivoted into one row per house, which saves a shuffle.
DAYS_PER_ROW = 8


def _filter_snapshot_days(snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Select rows for ``run_dates`` that have a house id, and add the previous and next dates."""
    filtered = snapshots.filter(
        col("run_date").isin(list(run_dates)) & isnotnull("house_id")
    )
    calendar = build_calendar(snapshots.sparkSession, run_dates)
    return filtered.select("run_date", *LISTING_COLUMNS).join(calendar, "run_date")


def _deduplicate_house_days(
    df: DataFrame, run_dates: Sequence[date | None]
) -> DataFrame:
    """Return the maximum row per house and ``run_date``, which must be one of ``run_dates``."""
    keys = ["house_id", "run_date"]
    value_columns = df.drop(*keys).columns
    if not 0 < len(run_dates) <= DAYS_PER_ROW:
        return select_max_row_per_key(df, keys, value_columns)
    row = struct("run_date", *value_columns)
    daily_rows = array(
        *(F.max(when(col("run_date").eqNullSafe(day), row)) for day in run_dates)
    )
    return df.groupBy("house_id").agg(inline(array_compact(daily_rows)))


def _pair_consecutive_snapshots(
    snapshots: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each house's maximum ``before`` and ``after`` rows for every run date but the first.

    Dates are split into blocks that overlap by one date. Each block is aggregated to one row per
    house, so any number of dates needs one shuffle and no window. A missing row is null.
    """
    last_pair_index = max(len(run_dates) - 2, 0)
    pairs_per_block = min(last_pair_index + 1, DAYS_PER_ROW - 1)
    dates = date_array(run_dates)
    date_index = col("number")
    block_start = col("start")
    pair_indices = greatest(date_index - 1, lit(0)), least(
        date_index, lit(last_pair_index)
    )
    block_starts = sequence(
        *(i - i % pairs_per_block for i in pair_indices), lit(pairs_per_block)
    )

    def max_row_at(offset: int) -> Column:
        return F.max(
            when(date_index == block_start + offset, struct(*ATTRIBUTE_COLUMNS))
        )

    def build_pair(offset: int) -> Column:
        run_date = get(dates, block_start + offset).alias("run_date")
        return struct(
            run_date,
            max_row_at(offset - 1).alias("before"),
            max_row_at(offset).alias("after"),
        )

    return (
        snapshots.filter(col("run_date").isin(list(run_dates)) & isnotnull("house_id"))
        .select(
            *LISTING_COLUMNS,
            (array_position(dates, col("run_date")) - 1).alias("number"),
        )
        .withColumn("start", explode(block_starts))
        .groupBy("house_id", "start")
        .agg(inline(array(*map(build_pair, range(1, pairs_per_block + 1)))))
        .filter(isnotnull("run_date"))
    )


def snapshot_changes(snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the houses added, removed or changed on each of ``run_dates`` except the first."""
    before, after = col("before"), col("after")
    change_type = (
        when(isnull(before), "added")
        .when(isnull(after), "removed")
        .otherwise("changed")
    )
    differences = {
        name: ~equal_null(before[name], after[name]) for name in ATTRIBUTE_COLUMNS
    }
    changed_columns = when(
        isnotnull(before) & isnotnull(after), concat_matching_names(differences)
    )
    return (
        _pair_consecutive_snapshots(snapshots, run_dates)
        .filter(~equal_null(before, after))
        .select(
            "run_date",
            "house_id",
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
    )


def extend_versions(
    latest_versions: DataFrame | None, snapshots: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Extend ``latest_versions``, if any, with ``run_dates`` later than all existing history.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while
    current). It is closed when the house changes or is missing from a snapshot. The result contains
    both the given and the new versions. Versions where ``is_newest`` is false are final.
    """
    intervals = _filter_snapshot_days(snapshots, run_dates).selectExpr(
        "run_date",
        *LISTING_COLUMNS,
        "1 AS version",
        "run_date AS valid_from",
        "next_run_date AS valid_to",
    )
    if latest_versions is None:
        intervals = _deduplicate_house_days(intervals, run_dates)
    else:
        confirmed_until = coalesce("valid_to", lit(min(run_dates, default=None)))
        stored_versions = latest_versions.drop("is_newest").withColumn(
            "valid_to", confirmed_until
        )
        # Treat stored versions as an extra snapshot with a null run date.
        intervals = _deduplicate_house_days(
            union_all([intervals, stored_versions]), [None, *run_dates]
        )

    house_window = Window.partitionBy("house_id").orderBy("valid_from")
    unbounded_window = house_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row = struct(*ATTRIBUTE_COLUMNS)
    previous_valid_to = lag("valid_to").over(house_window)
    is_continuation = equal_null("valid_from", previous_valid_to) & (
        row == lag(row).over(house_window)
    )
    # Keep each version's first interval and extend it to the end of that version's last interval.
    return (
        intervals.withColumns(
            {
                "continues": is_continuation,
                "end_before": previous_valid_to,
                "last_end": last("valid_to").over(unbounded_window),
            }
        )
        .filter("NOT continues")
        .select(
            *LISTING_COLUMNS,
            (
                first("version").over(house_window)
                + row_number().over(house_window)
                - 1
            ).alias("version"),
            "valid_from",
            coalesce(lead("end_before").over(house_window), "last_end").alias(
                "valid_to"
            ),
            lead("valid_from").over(house_window).isNull().alias("is_newest"),
        )
    )


def snapshots_as_of(versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Rebuild the snapshot as of each of ``dates`` from the version history, one row per house.

    A date without its own snapshot uses the most recent earlier one. No shuffle is required.
    """

    def is_valid_during(start: Column, end: Column) -> Column:
        return (col("valid_from") <= end) & (
            isnull("valid_to") | (col("valid_to") > start)
        )

    valid_dates = F.filter(date_array(dates), lambda day: is_valid_during(day, day))
    overlaps = is_valid_during(
        lit(min(dates, default=None)), lit(max(dates, default=None))
    )
    return versions.filter(overlaps).select(
        explode(valid_dates).alias("run_date"), *LISTING_COLUMNS
    )


def fill_from_earlier_snapshots(
    snapshots: DataFrame, columns: Sequence[str] = DIRTY_COLUMNS
) -> DataFrame:
    """Forward-fill nulls in ``columns`` for each house and count the filled values per row."""
    running_window = (
        Window.partitionBy("house_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in columns)
    return (
        deduplicate_houses(snapshots, columns, per=["run_date"])
        .withColumn("known_before", non_null_count)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in columns
            }
        )
        .withColumn("filled_count", non_null_count - col("known_before"))
        .drop("known_before")
    )
