"""Test batch job outputs, idempotency and failure recovery."""

import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rooftally.operators.history import snapshots_as_of
from rooftally.plans import backfill, maintenance
from rooftally.plans.history import (
    CHANGE_FEED,
    merge_into_history,
    publish_changes,
    read_history,
    record_snapshot,
)
from rooftally.plans.load import (
    REPAIRED_ROWS,
    UNIDENTIFIED_QUARANTINE,
    repair_missing_ids,
)
from rooftally.plans.summaries import (
    MartSummary,
    estimate_distinct_houses,
    store_house_sketches,
)
from rooftally.plans.transform import run_transform
from rooftally.queries import history_sql, loading_sql
from rooftally.sources.filesystem import Folder
from rooftally.sources.landing import land_files
from rooftally.sources.staged import read_staged
from rooftally.sources.tables import read_table
from tests.awkward import DAYS
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    assert_same_rows,
    make_csv_bytes,
    delivery,
    make_df,
    run_sql,
    to_tuples,
)


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_listings")


@pytest.fixture
def staged(spark, awkward_dir):
    return read_table(spark, awkward_dir, "staged_listings")


@pytest.fixture
def mart_rows(spark, awkward_dir):
    return read_table(spark, awkward_dir, "mart_listings")


def land(lake, day, *lines):
    land_files(
        lake,
        make_df(
            lake.spark, "raw_files", [delivery("a.csv", make_csv_bytes(*lines), day)]
        ),
    )


def find_files(lake, pattern):
    paths = sorted(Path(lake.root).glob(f"{pattern}/part-*"))
    assert paths
    return paths


def stop(*_):
    raise OSError("stopped")


def test_transform_rerun_preserves_other_partitions(spark, lake):
    for day in (DAY_1, DAY_2):
        land(lake, day, "1,,,1965,70,,Юг", "2,,,1890,80,,Север", "3,,,,,,Юг")
        reports = run_transform(spark, lake.root, day)
    assert to_tuples(reports["top_regions"]) == [(DAY_2, "Юг", 2), (DAY_2, "Север", 1)]
    day_1_files = find_files(lake, "stg/20240228"), find_files(
        lake, "reports/*/run_date=2024-02-28"
    )

    land(lake, DAY_2, "9")
    run_transform(spark, lake.root, DAY_2)

    assert to_tuples(read_staged(lake, [DAY_2]).select("house_id")) == [(9,)]
    decades = lake.dated_table("reports/buildings_per_decade").read()
    assert_same_rows(decades, [(1890, 1, DAY_1), (1960, 1, DAY_1)])
    assert all(file.exists() for files in day_1_files for file in files)


def test_id_repair_requires_exactly_one_unmatched_candidate(spark, lake):
    known = [
        (1, "Город, дом 1"),
        (1, "город, дом 1"),
        (2, "Город, дом 1"),
        (3, ""),
        (4, None),
    ]
    mart = make_df(
        spark, "mart_listings", [{"house_id": n, "full_address": a} for n, a in known]
    )
    address = " ГОРОД,\xa0\tдом 1 "
    rows = [
        {"full_address": address, "square": 5.0, "run_date": d}
        for d in (DAY_1, DAY_2, DAY_2)
    ]
    rows += [
        {"house_id": 2, "population": -1, "run_date": DAY_2},
        {"full_address": " "},
        {},
    ]

    result = repair_missing_ids(lake, make_df(spark, "staged_listings", rows), mart)

    assert_same_rows(
        result.select("run_date", "full_address", "candidates", "recovered_id"),
        [(DAY_1, address, 2, None), (DAY_1, " ", 0, None), (DAY_1, None, 0, None)]
        + [(DAY_2, address, 1, 1)] * 2,
    )
    repaired = (
        lake.dated_table(REPAIRED_ROWS).read().select("house_id", "square", "run_date")
    )
    assert_same_rows(repaired, [(1, 5.0, DAY_2)] * 2)
    assert lake.dated_table(UNIDENTIFIED_QUARANTINE).read().count() == 3


def test_upserts_tolerate_reordering_reruns_and_failures(
    lake, staged, mart_rows, awkward_dir, monkeypatch
):
    houses = maintenance.CurrentHousesTable(lake)
    houses.start_from(mart_rows)
    houses.merge_day(staged, DAY_3)
    before = to_tuples(houses.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_note", stop)
        houses.merge_day(staged, DAY_4)
    houses = maintenance.CurrentHousesTable(lake)
    houses.start_from(mart_rows)
    assert_same_rows(houses.read(), before)
    for day in (DAY_4, DAY_1, DAY_3, DAY_2):
        houses.merge_day(staged, day)
    assert_same_rows(
        houses.read(), run_sql(awkward_dir, loading_sql.MART_UPSERT_HOUSES)
    )


def test_compaction_is_not_published_on_row_count_mismatch(
    lake, mart_rows, monkeypatch
):
    expected = to_tuples(maintenance.compact_mart(lake, mart_rows))
    count_copies = maintenance.count_copies
    monkeypatch.setattr(
        maintenance, "count_copies", lambda df: count_copies(df).limit(5)
    )
    with pytest.raises(maintenance.RowCountMismatchError):
        maintenance.compact_mart(lake, mart_rows)
    assert_same_rows(lake.versioned_table(maintenance.COMPACTED_MART).read(), expected)


def test_backfill_resumes_after_failure(lake, raw, awkward_dir, monkeypatch):
    assert backfill.run_backfill(lake, raw, first=DAY_2, last=DAY_2) == [DAY_2]
    completed_files = find_files(lake, "mart_by_day/run_date=2024-02-29")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_note", stop)
        backfill.run_backfill(lake, raw, first=DAY_4)
    assert lake.dated_table(backfill.DATED_MART).days() == [DAY_2, DAY_4]
    assert backfill.get_completed_days(lake) == [DAY_2]

    assert backfill.run_backfill(lake, raw) == [DAY_1, DAY_3, DAY_4]
    assert backfill.run_backfill(lake, raw) == []

    assert find_files(lake, "mart_by_day/run_date=2024-02-29") == completed_files
    expected = run_sql(awkward_dir, loading_sql.BACKFILL_WITH_RESTART)
    assert_same_rows(backfill.summarize_backfill(lake), expected)


def test_only_days_with_late_rows_are_reloaded(spark, lake):
    rows = [
        {"house_id": 1, "run_date": DAY_1, "landed_at": datetime(2024, 2, 28, 23, 59)},
        {"house_id": 2, "run_date": DAY_2, "landed_at": datetime(2024, 2, 29, 1)},
        {"house_id": 3, "run_date": DAY_2, "landed_at": datetime(2024, 3, 1)},
        {"house_id": None, "run_date": DAY_3, "landed_at": datetime(2024, 3, 9)},
    ]
    raw = make_df(spark, "raw_listings", rows)
    backfill.replace_mart_days(
        lake, raw.filter(~backfill.is_late()), [DAY_1, DAY_2, DAY_3]
    )
    on_time_files = find_files(lake, "mart_by_day/run_date=2024-02-28")
    for _ in range(2):
        assert backfill.reload_late_days(lake, raw) == [DAY_2, DAY_3]
        assert_same_rows(
            backfill.read_dated_mart(lake).select("house_id"), [(1,), (2,), (3,)]
        )
    assert backfill.reload_late_days(lake, raw, since=DAY_4) == [DAY_3]
    assert find_files(lake, "mart_by_day/run_date=2024-02-28") == on_time_files


def test_version_history_builds_incrementally(lake, staged, awkward_dir):
    for day in (DAY_1, DAY_2, DAY_2, DAY_3, DAY_1, DAY_4):
        history = merge_into_history(lake, staged.filter(col("run_date") == day))
    assert_same_rows(history, run_sql(awkward_dir, history_sql.HOUSE_VERSION_HISTORY))


def test_multi_day_merge_matches_full_rebuild(lake, staged, awkward_dir, monkeypatch):
    monkeypatch.setattr("rooftally.operators.history.DAYS_PER_ROW", 1)
    merge_into_history(lake, staged, DAYS[:2])
    history = merge_into_history(lake, staged)
    assert_same_rows(history, run_sql(awkward_dir, history_sql.HOUSE_VERSION_HISTORY))


def test_history_handles_late_snapshot_after_multi_day_merge(lake, staged, awkward_dir):
    merge_into_history(lake, staged, [DAY_1, DAY_3, DAY_4])
    history = merge_into_history(lake, staged.filter(col("run_date") == DAY_2))
    assert_same_rows(history, run_sql(awkward_dir, history_sql.HOUSE_VERSION_HISTORY))


def test_late_and_corrected_snapshots_match_full_rebuild(lake, staged, awkward_dir):
    def get_snapshot(run_date):
        return staged.filter(col("run_date") == run_date)

    corrupted_df = (
        get_snapshot(DAY_3).filter("house_id % 2 = 0").withColumn("square", lit(70.0))
    )
    snapshots = [
        (get_snapshot(DAY_2), DAY_2),
        (get_snapshot(DAY_1), DAY_1),
        (get_snapshot(DAY_4), DAY_4),
        (corrupted_df, DAY_3),
    ]
    for df, run_date in (*snapshots, (get_snapshot(DAY_3), DAY_3)):
        assert record_snapshot(lake, df, run_date)
    files_before = find_files(lake, "*/*")
    assert not record_snapshot(lake, get_snapshot(DAY_2).repartition(3), DAY_2)
    assert find_files(lake, "*/*") == files_before

    history = read_history(lake)
    feed = run_sql(awkward_dir, history_sql.SNAPSHOT_CHANGES)
    assert_same_rows(history, run_sql(awkward_dir, history_sql.HOUSE_VERSION_HISTORY))
    assert_same_rows(
        lake.dated_table(CHANGE_FEED).read().select(*feed.column_names), feed
    )
    expected_snapshots = run_sql(awkward_dir, history_sql.SNAPSHOTS_FROM_HISTORY)
    assert_same_rows(snapshots_as_of(history, DAYS), expected_snapshots)


def test_change_feed_builds_incrementally(lake, staged, awkward_dir):
    for days in zip(DAYS, DAYS[1:]):
        schema = publish_changes(lake, staged, days).schema
    feed = lake.dated_table(CHANGE_FEED).read(schema)
    assert_same_rows(feed, run_sql(awkward_dir, history_sql.SNAPSHOT_CHANGES))


def test_mart_summary_counts_each_day_once(lake, staged, mart_rows, awkward_dir):
    for day in (DAY_2, DAY_1, DAY_2, DAY_4, DAY_3):
        summary = MartSummary(lake)
        summary.start_from(mart_rows)
        summary.add_day(staged.filter(col("run_date") == day), day)
    expected = run_sql(awkward_dir, history_sql.INCREMENTAL_MART_REPORT)
    assert_same_rows(MartSummary(lake).report(), expected)


def test_mart_summary_includes_day_without_valid_rows(spark, lake):
    summary = MartSummary(lake)
    summary.start_from(
        make_df(spark, "mart_listings", [{"house_id": 1, "maintenance_year": 1990}])
    )
    summary.add_day(make_df(spark, "staged_listings", [{"house_id": None}]), DAY_1)
    assert to_tuples(summary.report()) == [(DAY_1, None, 1, 1990.0, 1990.0, None)]


def test_date_range_distinct_counts_use_stored_sketches(spark, lake):
    for first_id, day in zip((0, 5, 10), DAYS):
        rows = [{"house_id": first_id + n, "run_date": day} for n in range(10)]
        store_house_sketches(lake, make_df(spark, "raw_listings", rows * 2))
    assert_same_rows(
        estimate_distinct_houses(lake, first=DAY_2, last=DAY_3),
        [(DAY_2, None, 20, 10, 10), (DAY_3, None, 20, 10, 15)],
    )
