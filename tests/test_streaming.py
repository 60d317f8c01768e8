"""Test that streaming results match batch results regardless of ordering, batching or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rooftally.queries import streams_sql
from rooftally.sources import raw
from rooftally.sources.filesystem import Folder
from rooftally.sources.landing import land_files
from rooftally.sources.tables import read_table, stream_table
from rooftally.streaming.deliveries import FilesToMart, DeduplicatedDeliveries
from rooftally.streaming.houses import (
    LargestHouses,
    LatestListings,
    NewHouses,
    SquareChanges,
)
from rooftally.streaming.monitors import ArrivalQuality, RegionReports
from rooftally.streaming.sinks import UpsertSink
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_arrow_table,
    assert_same_rows,
    make_csv_bytes,
    delivery,
    make_df,
    run_sql,
    to_tuples,
)


class Inbox:
    """An append-only Parquet source that streams one file per micro-batch."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder / f"{name}.parquet"
        self.name = name
        self.folder.mkdir()

    def deliver(self, rows):
        table = make_arrow_table(self.name, rows) if isinstance(rows, list) else rows
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return stream_table(
            self.spark, str(self.folder.parent), self.name, batch_bytes=1
        )


def fail_before_commit(job):
    """Patch the job to fail after writing a micro-batch but before committing it."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("stopped")

    job.write_batch = write_then_fail
    return job


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (DeduplicatedDeliveries, "raw_listings", "STREAM_DROP_REDELIVERIES"),
        (LatestListings, "raw_listings", "STREAM_CURRENT_HOUSES"),
        (RegionReports, "raw_listings", "STREAM_REGION_REPORTS"),
        (ArrivalQuality, "raw_listings", "STREAM_ARRIVAL_QUALITY"),
        (LargestHouses, "staged_listings", "STREAM_LARGEST_HOUSES"),
        (NewHouses, "raw_listings", "STREAM_NEW_HOUSES"),
        (SquareChanges, "raw_listings", "STREAM_SQUARE_CHANGES"),
    ],
)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, lake, tmp_path, awkward_dir, kind, table, sql
):
    job_args = (
        [read_table(spark, awkward_dir, "mart_listings")] if kind is NewHouses else []
    )
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    inbox = Inbox(spark, tmp_path, table)

    kind(lake, *job_args).catch_up(inbox.deliver(rows[:400]))
    with pytest.raises(StreamingQueryException, match="stopped"):
        fail_before_commit(kind(lake, *job_args)).catch_up(inbox.deliver(rows[400:900]))
    inbox.deliver(rows[900:910])
    actual_df = kind(lake, *job_args).catch_up(inbox.deliver(rows[910:]))

    assert_same_rows(actual_df, run_sql(awkward_dir, getattr(streams_sql, sql)))
    assert len(list(Path(lake.root).glob("streams/*/checkpoint/commits/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_loads_each_landed_file_into_mart_exactly_once(spark, lake):
    def land_and_run(job, *files):
        land_files(lake, make_df(spark, "raw_files", list(files)))
        return job.catch_up(job.landed_files())

    land_and_run(FilesToMart(lake), delivery("a.csv", make_csv_bytes("1", "-1"), DAY_2))
    with pytest.raises(StreamingQueryException, match="stopped"):
        land_and_run(
            fail_before_commit(FilesToMart(lake)),
            delivery("b.csv", make_csv_bytes("2", "2", "-2"), DAY_2),
            delivery("empty.csv", b"", DAY_3),
        )
    job = FilesToMart(lake, files_per_batch=1)
    mart_df = land_and_run(
        job, delivery("late.csv", make_csv_bytes("3")), delivery("utf8.csv", b"id\n4")
    )

    assert_same_rows(
        mart_df.select("house_id", "run_date"),
        [(1, DAY_2), (2, DAY_2), (2, DAY_2), (3, DAY_1)],
    )
    rejected_df = spark.read.parquet(job.rejected_rows.folder.path)
    assert_same_rows(rejected_df.select("house_id"), [(-1,), (-2,)])
    assert_same_rows(
        spark.read.parquet(job.rejected_files.folder.path).select(
            "file_path", "rejection"
        ),
        [
            ("raw/20240302/empty.csv", "empty"),
            ("raw/20240228/utf8.csv", "bad_encoding"),
        ],
    )


def test_batch_skips_directory_listing_and_sweep_rejects_empty_files_once(
    spark, lake, monkeypatch
):
    files = [delivery("a.csv", make_csv_bytes("1")), delivery("empty.csv", b"", DAY_2)]
    land_files(lake, make_df(spark, "raw_files", files))
    job = FilesToMart(lake)
    with monkeypatch.context() as patch:
        patch.delattr(raw, "list_files")
        patch.delattr(Folder, "names")
        job.write_batch(spark.sql("SELECT '20240228/a.csv' AS location"), 0)
    assert job.read().count() == 1

    job.sweep_empty_files()
    job.sweep_empty_files()
    land_files(lake, make_df(spark, "raw_files", [delivery("void.csv", b"")]))
    job.sweep_empty_files()
    rejected_df = spark.read.parquet(job.rejected_files.folder.path).select("location")
    assert_same_rows(rejected_df, [("20240229/empty.csv",), ("20240228/void.csv",)])


def test_area_correction_removes_house_from_ranking(spark, lake, tmp_path):
    inbox = Inbox(spark, tmp_path, "staged_listings")

    def deliver_and_rank(day, area_by_house):
        rows = [
            {"house_id": n, "square": area, "run_date": day}
            for n, area in area_by_house.items()
        ]
        ranking_df = LargestHouses(lake, limit=2).catch_up(inbox.deliver(rows))
        return [row.house_id for row in ranking_df.orderBy("rank").collect()]

    assert deliver_and_rank(DAY_2, {1: 900.0, 2: 800.0, 3: 700.0, 4: 600.0}) == [1, 2]
    assert deliver_and_rank(DAY_1, {4: 5000.0, 5: 850.0}) == [1, 5]
    assert deliver_and_rank(DAY_3, {1: 90.0, 5: None}) == [2, 3]


def test_late_rows_update_and_retract_alerts(spark, lake, tmp_path):
    inbox = Inbox(spark, tmp_path, "raw_listings")

    def deliver_and_get_alerts(area_by_day):
        rows = [
            {"house_id": 1, "run_date": day, "square": area}
            for day, area in area_by_day.items()
        ]
        return to_tuples(SquareChanges(lake).catch_up(inbox.deliver(rows)))

    assert deliver_and_get_alerts({DAY_1: "1 000", DAY_3: "900"}) == [
        (1, DAY_3, DAY_1, 1000.0, 900.0)
    ]
    assert deliver_and_get_alerts({DAY_2: "1e3"}) == [(1, DAY_3, DAY_2, 1000.0, 900.0)]
    assert deliver_and_get_alerts({DAY_3: "1000.0"}) == []


def test_upsert_sink_compacts_parts_and_ignores_replayed_batches(spark, lake):
    def sum_by_house(df):
        return df.groupBy("house_id").agg(F.sum("n").alias("n"))

    sink = UpsertSink(lake.folder("table"), sum_by_house, max_parts=2)
    for batch_id in range(7):
        for _ in range(2):
            sink.add(spark.range(2).selectExpr("id AS house_id", "1L AS n"), batch_id)
        assert_same_rows(sink.read(), [(0, batch_id + 1), (1, batch_id + 1)])
    assert len(lake.folder("table").names()) == 3
