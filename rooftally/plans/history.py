"""Change feed and SCD Type 2 history tables, which store changes instead of daily snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from rooftally.operators.days import list_run_dates
from rooftally.operators.history import (
    extend_versions,
    snapshot_changes,
    snapshots_as_of,
)
from rooftally.schema import LISTING_COLUMNS
from rooftally.sources.lake import Lake
from rooftally.sources.versioned import Version

CHANGE_FEED = "house_changes"
VERSION_HISTORY = "house_versions"


def publish_changes(
    lake: Lake, snapshots: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Write and return the change feed between consecutive snapshot ``days`` (default: all).

    The first day is only the comparison baseline, so a daily run passes the last two days.
    """
    days = list_run_dates(snapshots) if days is None else sorted(days)
    return lake.dated_table(CHANGE_FEED).replace_days(
        snapshot_changes(snapshots, days), days[1:]
    )


def merge_into_history(
    lake: Lake, snapshots: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Merge the snapshots for ``days`` (default: all) into the SCD Type 2 history and return it.

    A merge reads and rewrites only each house's latest version, so its cost does not grow with the
    history. Merging an unchanged day again is a no-op. A corrected or late-arriving day replays
    the merges from that day onward, with the other days' snapshots restored from the history.
    """
    _merge(lake, snapshots, _find_changed_days(lake, snapshots, days))
    return read_history(lake)


def record_snapshot(lake: Lake, snapshot: DataFrame, run_date: date) -> bool:
    """Apply a new, late or corrected snapshot to the feed and history; return False if unchanged.

    The history is written last so that the next run can recover from an interrupted one.
    """
    changed_days = _find_changed_days(lake, snapshot, [run_date])
    if changed_days:
        merged_days = sorted(_get_merged_digests(_list_active_merges(lake)))
        adjacent_days = [day for day in merged_days if day < run_date][-1:]
        adjacent_days += [day for day in merged_days if day > run_date][:1]
        combined_df = _union_restored_snapshots(
            lake, snapshot, [run_date], adjacent_days
        )
        publish_changes(lake, combined_df, [run_date, *adjacent_days])
        _merge(lake, snapshot, changed_days)
    return bool(changed_days)


def read_history(lake: Lake) -> DataFrame:
    """Read all house versions: the latest merge's output plus those finalized by earlier merges."""
    latest_merge = next(lake.versioned_table(VERSION_HISTORY).require_versions())
    earlier_paths = (merge.folder.path for merge in _list_active_merges(lake)[1:])
    earlier_df = lake.spark.read.schema(latest_merge.schema).parquet(*earlier_paths)
    return (
        latest_merge.read()
        .unionByName(earlier_df.filter("NOT is_newest"))
        .drop("is_newest")
    )


def _list_active_merges(lake: Lake) -> list[Version]:
    """Return the merges not superseded by a replay, newest first."""
    merges, cutoff_date = [], date.max
    for merge in lake.versioned_table(VERSION_HISTORY).versions():
        if all(day < cutoff_date for day in _get_merged_digests([merge])):
            merges.append(merge)
            cutoff_date = date.fromisoformat(
                merge.facts.get("first_day", cutoff_date.isoformat())
            )
    return merges


def _get_merged_digests(merges: Sequence[Version]) -> dict[date, str | None]:
    """Map each day covered by the latest of ``merges`` to the digest of its rows."""
    metadata = merges[0].facts if merges else {}
    digests = metadata.get("digests", {})
    return {
        date.fromisoformat(day): digests.get(day) for day in metadata.get("days", [])
    }


def _find_changed_days(
    lake: Lake, snapshots: DataFrame, days: Sequence[date] | None
) -> dict[date, str]:
    """Return digests for the ``days`` that are missing from the history or whose rows changed."""
    if days is not None:
        snapshots = snapshots.filter(col("run_date").isin(list(days)))
    row_hash = xxhash64(*LISTING_COLUMNS, *map(isnull, LISTING_COLUMNS)).cast(
        "decimal(28)"
    )
    digest_rows = (
        snapshots.groupBy("run_date").agg(F.sum(row_hash).cast("string")).collect()
    )
    merged_digests = _get_merged_digests(_list_active_merges(lake))
    digests = dict.fromkeys(days or [], "") | dict(digest_rows)
    return {
        day: digest
        for day, digest in digests.items()
        if merged_digests.get(day) != digest
    }


def _merge(lake: Lake, snapshots: DataFrame, changed_days: dict[date, str]) -> None:
    merges = _list_active_merges(lake)
    if merges and not changed_days:
        return
    digests = _get_merged_digests(merges) | changed_days
    base_merges = [
        merge
        for merge in merges
        if all(day < min(changed_days) for day in _get_merged_digests([merge]))
    ]
    days = sorted(digests.keys() - _get_merged_digests(base_merges).keys())
    latest_versions_df = (
        base_merges[0].read().filter("is_newest") if base_merges else None
    )
    combined_df = _union_restored_snapshots(
        lake, snapshots, list(changed_days), [d for d in days if d not in changed_days]
    )
    lake.versioned_table(VERSION_HISTORY).publish(
        extend_versions(latest_versions_df, combined_df, days),
        days=[day.isoformat() for day in sorted(digests)],
        digests={day.isoformat(): digest for day, digest in digests.items()},
        first_day=min(days, default=date.min).isoformat(),
    )


def _union_restored_snapshots(
    lake: Lake, snapshots: DataFrame, days: Sequence[date], history_days: Sequence[date]
) -> DataFrame:
    """Union the ``snapshots`` for ``days`` with ``history_days`` restored from the history."""
    df = snapshots.filter(col("run_date").isin(list(days))).select(
        "run_date", *LISTING_COLUMNS
    )
    return (
        df.unionByName(snapshots_as_of(read_history(lake), history_days))
        if history_days
        else df
    )
