"""Test file ingestion queries against a reference CSV parser."""

import pyarrow.parquet as pq
import pytest

from rooftally.plans.transform import transform_days
from rooftally.queries import files, reports_sql, streams
from rooftally.queries.shared_sql import (
    CLEANED,
    COLUMNS,
    MEETS_MART_CONSTRAINTS,
    CSV_ROUNDTRIP_COLUMNS,
)
from rooftally.sources.landing import land_files
from rooftally.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql, write_tables
from tests.plain_csv import read_delivered_files, parse_delivered_rows, inspect_file

STAGED = f"(SELECT * REPLACE ({CSV_ROUNDTRIP_COLUMNS}) FROM {CLEANED})"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def parsed_dir(tables_dir, tmp_path_factory):
    """Write reference tables with raw listings parsed from the delivered files."""
    rows = parse_delivered_rows(read_delivered_files(tables_dir))
    return write_tables(
        tmp_path_factory.mktemp("parsed"),
        raw_listings=[{**row, "source_file": row["file_path"]} for row in rows],
        mart_listings=pq.read_table(f"{tables_dir}/mart_listings.parquet").to_pylist(),
    )


def test_scan_returns_every_accepted_record(spark, tables_dir, either_way):
    expected = [
        row.values() for row in parse_delivered_rows(read_delivered_files(tables_dir))
    ]
    assert_same_rows(files.raw_csv_scan(spark, tables_dir), expected)


def test_validation_reports_every_file(spark, tables_dir, either_way):
    expected, originals = [], {}
    for file in sorted(
        read_delivered_files(tables_dir), key=lambda file: file["file_path"]
    ):
        path = file["file_path"]
        day = file["run_date"]
        content = file["content"]
        status, records = inspect_file(content)
        counts = (None, None)
        if records is not None:
            counts = (len(records), sum(len(record) != 12 for record in records))
        expected.append(
            (path, day, len(content), status, *counts, originals.get((day, content)))
        )
        originals.setdefault((day, content), path)
    assert_same_rows(files.raw_file_validation(spark, tables_dir), expected)


def test_transform_stages_every_cleaned_record(spark, tables_dir, parsed_dir):
    expected = run_sql(parsed_dir, f"SELECT run_date, {COLUMNS} FROM {STAGED}")
    assert_same_rows(files.transform_raw_to_staged(spark, tables_dir), expected)


def test_transform_builds_reports_before_staging_trims_values(
    lake, tables_dir, parsed_dir
):
    days = land_files(lake, read_table(lake.spark, tables_dir, "raw_files"))
    reports = transform_days(lake, days)
    assert len(reports) == 5
    for name, report in reports.items():
        assert_same_rows(
            report, run_sql(parsed_dir, getattr(reports_sql, name.upper()))
        )


def test_daily_job_ranks_loaded_mart(spark, tables_dir, parsed_dir):
    ranking_sql = f"""
        WITH mart AS (FROM mart_listings UNION ALL SELECT {COLUMNS} FROM {STAGED} WHERE {MEETS_MART_CONSTRAINTS})
        SELECT row_number() OVER (ORDER BY square DESC, address NULLS FIRST) AS rank,
               address, square, (SELECT count(*) FROM mart)
        FROM mart WHERE square > 60 AND NOT isnan(square) QUALIFY rank <= 25"""
    assert_same_rows(
        files.daily_etl_run(spark, tables_dir), run_sql(parsed_dir, ranking_sql)
    )


def test_stream_appends_every_valid_record(spark, tables_dir, parsed_dir):
    mart_sql = f"SELECT source_file, run_date, {COLUMNS} FROM {CLEANED} WHERE {MEETS_MART_CONSTRAINTS}"
    assert_same_rows(
        streams.stream_files_to_mart(spark, tables_dir), run_sql(parsed_dir, mart_sql)
    )
