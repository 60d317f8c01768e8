"""Readers and writers for the staged zone: one folder per day of UTF-8 CSV files with a header.

A CSV round trip preserves numbers and text, except that leading and trailing whitespace and control
characters are trimmed, and empty strings are read back as null.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, substring_index

from rooftally.runtime import run_concurrently, materialize, union_all, make_unique_name
from rooftally.schema import CLEAN_SCHEMA, LISTING_COLUMNS, require_schema
from rooftally.sources import raw
from rooftally.sources.blobs import (
    split_into_blocks,
    concat_files,
    open_folder,
    with_content,
)
from rooftally.sources.filesystem import Folder
from rooftally.sources.lake import STAGED_ZONE, Lake, file_location, parse_run_date
from rooftally.sources.records import align_to_record_boundaries, parse_records

CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "lineSep": "\n"}
HEADER_LINE = f"{raw.HEADER}\n".encode()

# Spark reads each multi-line CSV file in a single task. Files above this size are read in blocks.
WHOLE_FILE_BYTES = 128 * 2**20

# Keeps files near 100 MB, so that they do not need to be split on read.
ROWS_PER_FILE = 250_000

# Maximum number of days written concurrently. Also caps the number of scans over the listings.
DAYS_AT_ONCE = 8


def write_staged_day(
    lake: Lake, listings: DataFrame, run_date: date, single_file: bool = False
) -> None:
    """Overwrite one day's staged folder with ``listings``.

    ``single_file`` is for consumers that cannot read multiple files. On a mounted file system,
    tasks write that file in parallel. HDFS and object stores allow only one writer per file, so
    there a single task writes the whole day, while the upstream stages still run in parallel.
    """
    rows = require_schema(listings, CLEAN_SCHEMA).select(*LISTING_COLUMNS)
    folder = lake.day_folder(STAGED_ZONE, run_date)
    if not single_file:
        _write_csv(rows, folder, maxRecordsPerFile=ROWS_PER_FILE)
    elif folder.mounted_path:
        _write_single_csv(lake, rows, folder)
    else:
        _write_csv(rows.repartition(1), folder, maxRecordsPerFile=0)


def write_staged_days(lake: Lake, listings: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the folder for each of ``days`` with the listings for that ``run_date``.

    Each day is written by a separate job with its own filter. For long date ranges, the listings
    are first materialized in one pass, partitioned by day, so each job reads only its partition.
    """
    if len(days) > DAYS_AT_ONCE:
        filtered = listings.filter(col("run_date").isin(list(days)))
        listings = materialize(filtered, partition_by=["run_date"])
    write_jobs = (
        partial(write_staged_day, lake, listings.filter(col("run_date") == day), day)
        for day in days
    )
    run_concurrently(lake.spark, write_jobs, DAYS_AT_ONCE)


def read_staged(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Read the staged listings and their ``run_date`` for ``days`` (default: all days)."""
    days = lake.days(STAGED_ZONE) if days is None else days
    folders = [lake.day_folder(STAGED_ZONE, day) for day in days]
    paths = [folder.path for folder in folders]
    # Validate the header against the schema, so reordered columns fail instead of being misread.
    rows = lake.spark.read.csv(
        paths, schema=CLEAN_SCHEMA, enforceSchema=False, multiLine=True, **CSV_OPTIONS
    )
    file_path = col("_metadata.file_path")
    columns = parse_run_date(substring_index(file_path, "/", -2)), *LISTING_COLUMNS
    large_files = _find_large_files(lake, folders)
    if not large_files:
        return rows.select(*columns)
    remaining_rows = rows.filter(
        ~file_path.isin([file.file_path for file in large_files])
    )
    return union_all(
        [remaining_rows.select(*columns), _read_in_blocks(lake, large_files)]
    )


def _write_csv(rows: DataFrame, folder: Folder, **options: str | int) -> None:
    rows.write.options(**options).csv(folder.path, mode="overwrite", **CSV_OPTIONS)


def _write_single_csv(lake: Lake, rows: DataFrame, folder: Folder) -> None:
    """Write part files in parallel and concatenate them, and only then overwrite ``folder``."""
    temp_dir = lake.folder(STAGED_ZONE) / f"_{make_unique_name('draft')}"
    parts_dir = temp_dir / "parts"
    merged_file = temp_dir / "joined"
    try:
        _write_csv(rows, parts_dir, compression="none")
        first_part, *other_parts = _list_csv_files(parts_dir)
        if other_parts:
            num_tasks = _get_task_count(lake, parts_dir.size_bytes())
            concat_files(
                parts_dir, HEADER_LINE, merged_file, raw.BLOCK_BYTES, num_tasks
            )
        # An empty write creates one header-only file, which is then replaced by the complete file.
        _write_csv(rows.limit(0), folder, compression="none")
        (placeholder,) = _list_csv_files(folder)
        placeholder.remove()
        (merged_file if other_parts else first_part).move_to(placeholder)
    finally:
        temp_dir.remove()


def _list_csv_files(folder: Folder) -> list[Folder]:
    return [folder / name for name in folder.names() if name.endswith(".csv")]


def _find_large_files(lake: Lake, folders: Sequence[Folder]) -> list[Row]:
    """Return ``file_path``, ``location`` and ``size_bytes`` of files too large for one task.

    Compressed files and files with an unexpected header are left for Spark to read or reject.
    """
    paths = [
        folder.path for folder in folders if folder.size_bytes() > WHOLE_FILE_BYTES
    ]
    if not paths:
        return []
    zone = lake.folder(STAGED_ZONE)
    size = col("_metadata.file_size")
    large_files = (
        lake.spark.read.load(paths, "binaryFile")
        .filter(size > WHOLE_FILE_BYTES)
        .select("_metadata.file_path", file_location(zone), size.alias("size_bytes"))
    )
    if large_files.isEmpty():
        return []
    header_ranges = large_files.withColumns(
        {"start": lit(0), "end": lit(len(HEADER_LINE))}
    )
    valid_files = with_content(header_ranges, open_folder(zone)).filter(
        col("content") == lit(HEADER_LINE)
    )
    return valid_files.select(*large_files.columns).collect()


def _read_in_blocks(lake: Lake, files: Sequence[Row]) -> DataFrame:
    zone_fs = open_folder(lake.folder(STAGED_ZONE))
    num_tasks = _get_task_count(lake, sum(file.size_bytes for file in files))
    manifest = lake.spark.createDataFrame(
        pa.Table.from_pylist([file.asDict() for file in files])
    )
    file_info = manifest.select("location", "size_bytes", lit("utf-8").alias("codec"))
    ranges = align_to_record_boundaries(
        split_into_blocks(file_info, raw.BLOCK_BYTES, num_tasks), zone_fs
    )
    repartitioned = ranges.select("*", parse_run_date("location")).repartition(
        num_tasks, "location", "start"
    )
    return parse_records(repartitioned, zone_fs, CLEAN_SCHEMA).select(
        "run_date", *LISTING_COLUMNS
    )


def _get_task_count(lake: Lake, size: int) -> int:
    min_tasks = min(
        math.ceil(size / raw.BLOCK_BYTES), lake.spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, size // raw.TASK_BYTES + 1)
