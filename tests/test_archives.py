"""Test extraction of delivered archives. All archives, including corrupt ones, are synthetic."""

import hashlib
import io
import os
import random
import zipfile
import zlib
from collections import Counter
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from rooftally.plans.ingest import ingest_days
from rooftally.plans.unpack import ARCHIVE_QUARANTINE, Archives, unpack_days
from rooftally.queries import files
from rooftally.queries.shared_sql import MEETS_MART_CONSTRAINTS
from rooftally.sources.blobs import whole_file
from rooftally.sources.filesystem import Folder
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_csv_bytes,
    delivery,
    make_df,
    run_sql,
    setting,
    to_tuples,
    write_tables,
    make_zip_bytes,
)
from tests.plain_csv import parse_delivered_rows
from tests.test_file_queries import STAGED

LATER = datetime(2024, 3, 1)


def stored(entries: dict[str, bytes]) -> bytes:
    return make_zip_bytes(entries, zipfile.ZIP_STORED)


def make_corrupt_archive(entries: dict[str, bytes]) -> bytes:
    """Build an archive in which the entry containing "sound" fails its CRC check."""
    return stored(entries).replace(b"sound", b"found")


def mark_encrypted(zip_bytes: bytes) -> bytes:
    flags_offset = zip_bytes.index(b"PK\x01\x02") + 8
    return zip_bytes[:flags_offset] + b"\x01" + zip_bytes[flags_offset + 1 :]


def read_raw_zone(lake) -> dict[str, bytes]:
    paths = (path for path in Path(lake.root, "raw").rglob("*") if path.is_file())
    return {str(path.relative_to(lake.root)): path.read_bytes() for path in paths}


def test_assigns_first_matching_status_to_each_archive(spark, lake):
    def unpacked_outcome(
        name: str, content: bytes, num_ignored: int = 0, day: str = "20240228"
    ) -> tuple:
        digest = hashlib.sha256(content).hexdigest()
        return "unpacked", f"raw/{day}/{name}", num_ignored, len(content), digest

    replaced = "replaced", "raw/20240228/a.csv", 0, None, None
    damaged, empty, bad_name = (
        (status, *[None] * 4) for status in ("damaged", "empty", "bad_name")
    )
    cases = [
        ({"content": make_zip_bytes({"a.csv": b"tie"}), "landed_at": LATER}, replaced),
        (
            {"content": make_zip_bytes({"a.csv": b"won"}), "landed_at": LATER},
            unpacked_outcome("a.csv", b"won"),
        ),
        ({"content": make_zip_bytes({"a.csv": b"early"})}, replaced),
        (
            {"content": make_corrupt_archive({"a.csv": b"sound"}), "landed_at": LATER},
            damaged,
        ),
        (
            {"content": stored({"a.csv": b""}), "run_date": DAY_2},
            unpacked_outcome("a.csv", b"", day="20240229"),
        ),
        (
            {
                "content": make_corrupt_archive(
                    {"дома/№ 1, a+b.csv": b"1", "z": b"sound"}
                )
            },
            unpacked_outcome("дома/№ 1, a+b.csv", b"1", num_ignored=1),
        ),
        (
            {"content": stored({"Q.csv": b"2"}).replace(b"Q.c", b"\x81.c")},
            unpacked_outcome("ü.csv", b"2"),
        ),
        ({"content": b""}, damaged),
        ({"content": b"no zip at all" * 200}, damaged),
        ({"content": stored({"b.csv": b"1"})[:-9]}, damaged),
        ({"content": mark_encrypted(stored({"../b.csv": b"1"}))}, damaged),
        ({"content": stored({})}, empty),
        *(
            ({"content": stored({name: b"", "b.csv": b"1"})}, bad_name)
            for name in ("d/", "/b", "../b", "a/./b")
        ),
    ]
    rows = [
        {"archive_id": 2**40 + n, "run_date": DAY_1, **row}
        for n, (row, _) in enumerate(cases)
    ]
    expected = [
        (row["archive_id"], row["run_date"], *case[1]) for row, case in zip(rows, cases)
    ]
    archives = Archives(make_df(spark, "delivered_archives", rows))

    assert to_tuples(unpack_days(lake, archives, [DAY_2])) == [expected[4]]
    for _ in range(2):
        assert_same_rows(unpack_days(lake, archives), expected)
        assert read_raw_zone(lake) == {
            "raw/20240228/a.csv": b"won",
            "raw/20240228/дома/№ 1, a+b.csv": b"1",
            "raw/20240228/ü.csv": b"2",
            "raw/20240229/a.csv": b"",
        }
    quarantine_df = (
        lake.dated_table(ARCHIVE_QUARANTINE).read().filter("reason IS NOT NULL")
    )
    rejected = [
        (row["content"], outcome[0]) for row, outcome in cases if not outcome[1]
    ]
    assert_same_rows(quarantine_df.select("content", "refusal"), rejected)


def test_large_archive_is_spilled_to_disk(spark):
    content = random.Random(1).randbytes(5 * 2**20)
    archives = Archives(
        make_df(spark, "delivered_archives", [{"archive_id": 1, "content": content}])
    )

    def measure_sizes(row: dict, archive_file) -> dict:
        bytes_in_row = sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        return {
            "in_row": bytes_in_row,
            "on_disk": os.fstat(archive_file.fileno()).st_size,
        }

    sizes_df = archives.visit(
        archives.table, measure_sizes, "in_row long, on_disk long"
    )
    assert to_tuples(sizes_df.select("in_row", "on_disk")) == [(0, len(content))]


def test_validates_and_extracts_archives_spanning_arrow_batches(spark, lake):
    rng = random.Random(2)
    overhead = len(stored({"0.csv": b""}))
    sizes = [2**20 - 1, 2**20, 2**20 + 1, overhead, 3 * 2**20, 500]
    entries = {
        f"{n}.csv": rng.randbytes(size - overhead) for n, size in enumerate(sizes)
    }
    valid = [stored({name: content}) for name, content in entries.items()]
    corrupt = [
        valid[4][500:],
        b"",
        valid[4][:-9],
        make_corrupt_archive({"a.csv": b"sound" + bytes(2**21)}),
        None,
    ]
    rows = [
        {"archive_id": n, "content": content}
        for n, content in enumerate(corrupt + valid)
    ]
    archives = Archives(make_df(spark, "delivered_archives", rows).coalesce(1))

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        outcomes = unpack_days(lake, archives).orderBy("archive_id").collect()

    assert [row.status for row in outcomes] == ["damaged"] * len(corrupt) + [
        "unpacked"
    ] * len(valid)
    assert read_raw_zone(lake) == {
        f"raw/20240228/{name}": content for name, content in entries.items()
    }


def test_extracts_first_entry_of_each_inbox_archive(spark, lake, tmp_path):
    contents = {
        "north.zip": make_zip_bytes(
            {"export/houses.csv": make_csv_bytes("1"), "notes.txt": b"ignored"}
        ),
        "outdated.ZIP": make_zip_bytes({"export/houses.csv": make_csv_bytes("9")}),
        "south.zip": stored({"south.csv": make_csv_bytes("2" + "," * 5000)}),
        "cut.zip": stored({"west.csv": make_csv_bytes("3" + "," * 5000)})[500:],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    os.utime(tmp_path / "outdated.ZIP", (0, 0))
    for _ in range(2):
        outcomes = unpack_days(
            lake, Archives.in_inbox(Folder(spark, str(tmp_path)), DAY_1)
        )
    statuses = sorted(row.status for row in outcomes.collect())
    assert statuses == ["damaged", "replaced", "unpacked", "unpacked"]
    assert_same_rows(ingest_days(lake).select("house_id"), [(1,), (2,)])


def test_rejects_delivery_without_files(spark, lake, tmp_path):
    inbox = Folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no zip archive"):
        Archives.in_inbox(inbox, DAY_1)
    (tmp_path / "empty.zip").write_bytes(stored({}))
    assert unpack_days(lake, Archives.in_inbox(inbox, DAY_1)).first().status == "empty"
    assert lake.days("raw") == []


def test_failed_write_preserves_original_and_removes_temp_file(tmp_path):
    (tmp_path / "a.csv").write_bytes(b"old")
    with pytest.raises(OSError, match="stopped"):
        with whole_file(fs.LocalFileSystem(), str(tmp_path / "a.csv")) as file:
            file.write(b"half")
            raise OSError("stopped")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"old"]


def test_sample_archives_are_unpacked_byte_for_byte(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/delivered_archives.parquet")
    contents = dict(to_tuples(table.select(["archive_id", "content"])))
    outcomes = files.unpack_delivered_archives(spark, sample_dir).collect()
    assert sorted(row.archive_id for row in outcomes) == sorted(contents)
    assert len({row.status for row in outcomes}) == 5
    for row in (row for row in outcomes if row.status == "unpacked"):
        archive = zipfile.ZipFile(io.BytesIO(contents[row.archive_id]))
        assert (
            row.sha256
            == hashlib.sha256(archive.read(archive.infolist()[0])).hexdigest()
        )


def test_pipeline_reports_metrics_for_every_day(spark, tmp_path):
    listings_csv = make_csv_bytes(
        "1,,,1960,900,,,, big ", "1,,,1960,900,,,,big", "-2,,,1991,999", ",,"
    )
    deliveries = [
        (DAY_1, b"broken"),
        (DAY_2, make_zip_bytes({"a.csv": make_csv_bytes("7,,,,5000")})),
        (DAY_2, make_zip_bytes({"a.csv": listings_csv})),
        (DAY_2, make_zip_bytes({"v1.0/_more": make_csv_bytes("3,,,,70")})),
        (DAY_2, make_zip_bytes({"notes.txt": b"plain text"})),
        (DAY_2, make_zip_bytes({})),
        (DAY_3, make_zip_bytes({"fixes/a.csv": make_csv_bytes("4,,,2001,800,,,,new")})),
    ]
    rows = [
        {"archive_id": n, "run_date": d, "content": c}
        for n, (d, c) in enumerate(deliveries)
    ]
    mart_rows = [{"house_id": 9, "square": 60.0}]
    tables_dir = write_tables(
        tmp_path, delivered_archives=rows, mart_listings=mart_rows
    )
    assert sorted(to_tuples(files.delivery_to_mart_run(spark, tables_dir))) == [
        (DAY_1, 1, 0, 0, 0, 0, None, None, 1, []),
        (DAY_2, 1, 3, 1, 5, 3, 1970.33, 1960.0, 4, ["big", "big", None]),
        (DAY_3, 0, 1, 0, 1, 1, 2001.0, 2001.0, 5, ["big", "big", "new", None]),
    ]


def test_pipeline_matches_reference_on_sample_data(spark, sample_dir, tmp_path):
    archives = pq.read_table(f"{sample_dir}/delivered_archives.parquet").to_pylist()
    latest_files = {}
    rejected_counts = Counter(row["run_date"] for row in archives)
    for row in sorted(archives, key=lambda row: (row["landed_at"], row["archive_id"])):
        with suppress(zipfile.BadZipFile, zlib.error, IndexError):
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            entry = archive.infolist()[0]
            file = delivery(entry.filename, archive.read(entry), row["run_date"])
            if not {"", ".", ".."} & set(entry.filename.split("/")):
                latest_files[file["file_path"]] = file
                rejected_counts[row["run_date"]] -= 1
    mart_rows = pq.read_table(f"{sample_dir}/mart_listings.parquet").to_pylist()
    records = parse_delivered_rows(list(latest_files.values()))
    metrics_sql = f"""
        WITH mart AS (
            SELECT DATE '0001-01-01' AS since, address, square FROM mart_listings
            UNION ALL SELECT run_date, address, square FROM {STAGED} WHERE {MEETS_MART_CONSTRAINTS})
        SELECT run_date, count(*), count(*) FILTER ({MEETS_MART_CONSTRAINTS}), median(maintenance_year),
               (SELECT count(*) FROM mart WHERE since <= run_date),
               (SELECT list(address ORDER BY square DESC, address NULLS FIRST)[:25] FROM mart
                WHERE since <= run_date AND square > 60 AND NOT isnan(square))
        FROM {STAGED} GROUP BY run_date"""
    expected = run_sql(
        write_tables(tmp_path, raw_listings=records, mart_listings=mart_rows),
        metrics_sql,
    )

    actual_df = files.delivery_to_mart_run(spark, sample_dir)

    assert_same_rows(
        actual_df.select("run_date", "archives_refused"), rejected_counts.items()
    )
    unpacked_counts = Counter(file["run_date"] for file in latest_files.values())
    assert_same_rows(
        actual_df.select("run_date", "files_unpacked"), unpacked_counts.items()
    )
    assert_same_rows(actual_df.drop(*actual_df.columns[1:4], "mean_year"), expected)


@pytest.mark.parametrize(
    "query", [files.unpack_delivered_archives, files.delivery_to_mart_run]
)
def test_handles_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
