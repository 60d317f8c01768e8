"""Ingestion jobs that validate and read landed files and maintain a file manifest."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    concat_ws,
    conv,
    count,
    count_if,
    sha2,
    substring,
)

from rooftally.operators.skew import lookup
from rooftally.runtime import run_concurrently, materialize
from rooftally.sources import raw
from rooftally.sources.lake import RAW_ZONE, Lake
from rooftally.sources.raw import RAW_ENCODING, RawFiles

RAW_TABLE = "raw_listings"
MANIFEST_TABLE = "manifest"
FILE_QUARANTINE = "quarantine/files"


def read_accepted(
    lake: Lake, days: Sequence[date], encoding: str = RAW_ENCODING
) -> DataFrame:
    """Read the raw listings for ``days``. Rejected files are copied to quarantine and skipped."""
    raw_files = RawFiles.of_days(lake, days, encoding)
    _quarantine_rejected_files(lake, raw_files, days)
    return raw.to_raw_listings(raw_files.records())


def ingest_days(
    lake: Lake, days: Sequence[date] | None = None, encoding: str = RAW_ENCODING
) -> DataFrame:
    """Write the raw listings for ``days`` (default: all) to a date-partitioned Parquet table.

    Downstream jobs can then split, prune and filter their input instead of parsing whole CSV files.
    """
    days = lake.days(RAW_ZONE) if days is None else days
    return lake.dated_table(RAW_TABLE).replace_days(
        read_accepted(lake, days, encoding), days
    )


def validate_days(
    lake: Lake, days: Sequence[date] | None = None, encoding: str = RAW_ENCODING
) -> DataFrame:
    """Write and return a manifest with one row per landed file, and quarantine rejected files.

    ``status`` is the rejection reason, ``no_records`` or ``ok``. For readable files, ``records`` is
    the record count and ``ragged_records`` counts those without exactly twelve fields.
    ``copy_of`` is the path of the first byte-identical file from the same day.
    """
    days = lake.days(RAW_ZONE) if days is None else days
    raw_files = RawFiles.of_days(lake, days, encoding)
    duplicates_df, _ = run_concurrently(
        lake.spark,
        [
            partial(_find_duplicate_files, raw_files),
            partial(_quarantine_rejected_files, lake, raw_files, days),
        ],
    )
    records_df = raw_files.records()
    counts_df = records_df.groupBy("location").agg(
        count("*").alias("records"), count_if("ragged").alias("ragged_records")
    )
    manifest_df = (
        raw_files.table.join(counts_df, "location", "left")
        .join(duplicates_df, "location", "left")
        .selectExpr(
            "file_path",
            "run_date",
            "size_bytes",
            "coalesce(rejection, if(records IS NULL, 'no_records', 'ok')) AS status",
            "if(rejection IS NULL, coalesce(records, 0), NULL) AS records",
            "if(rejection IS NULL, coalesce(ragged_records, 0), NULL) AS ragged_records",
            "copy_of",
        )
    )
    return lake.dated_table(MANIFEST_TABLE).replace_days(manifest_df, days)


def _quarantine_rejected_files(
    lake: Lake, raw_files: RawFiles, days: Sequence[date]
) -> None:
    lake.dated_table(FILE_QUARANTINE).replace_days(raw_files.rejected_blocks(), days)


def _find_duplicate_files(raw_files: RawFiles) -> DataFrame:
    """Return ``location`` and ``copy_of`` for files that duplicate another from the same day.

    Only files with matching sizes are read. Each block is hashed with its offset, and the digests
    are XORed word by word, so hashing a large file is parallelized across tasks.
    """
    files_df = raw_files.table
    size_keys = ["run_date", "size_bytes"]
    shared_sizes_df = files_df.groupBy(*size_keys).count().filter("count > 1")
    blocks_df = raw_files.blocks(files_df.join(shared_sizes_df, size_keys, "left_semi"))
    digest = sha2(concat_ws(":", "start", sha2("content", 256)), 256)
    words = (
        conv(substring("digest", pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31, 46)
    )
    checksums_df = materialize(
        blocks_df.withColumn("digest", digest)
        .groupBy("location", "file_path", *size_keys)
        .agg(array(*map(bit_xor, words)).alias("checksum"))
    )
    content_keys = [*size_keys, "checksum"]
    originals_df = checksums_df.groupBy(*content_keys).agg(
        F.min("file_path").alias("copy_of")
    )
    duplicates_df = lookup(checksums_df, originals_df, content_keys).filter(
        "copy_of != file_path"
    )
    return duplicates_df.select("location", "copy_of")
