"""The extract job: unpack delivered zip archives into the raw zone.

Only the first entry of an archive is extracted. All archives are validated before any file is
written, so a rejected archive never creates or overwrites a raw file. Deflated entries are not
splittable, so each streams through one task, whose Python worker never holds the whole archive.
"""

from __future__ import annotations

import errno
import hashlib
import io
import logging
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    xxhash64,
)

from rooftally.runtime import run_concurrently, materialize, materialize_with_metric
from rooftally.sources.blobs import (
    list_files,
    open_folder,
    map_file_content,
    with_values,
)
from rooftally.sources.filesystem import Folder
from rooftally.sources.lake import RAW_ZONE, Lake, format_run_date
from rooftally.sources.landing import landing

log = logging.getLogger(__name__)

ARCHIVE_LOG = "archives"
ARCHIVE_QUARANTINE = "quarantine/archives"

REJECTION_STATUSES = ("damaged", "empty", "bad_name")

# Exceptions the zip reader raises for corrupt archives. Storage errors are not included.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_VALIDATION_RESULT_SCHEMA = """
    refusal string, reason string,
    file_path string, ignored_entries long, size_bytes long, sha256 string
"""


@dataclass(frozen=True)
class Archives:
    """A table of ``archive_id``, ``archive_path``, ``run_date``, ``landed_at`` and ``content``.

    If ``inbox`` is set, bytes are read from ``archive_path`` on that filesystem, not ``content``.
    """

    table: DataFrame
    inbox: fs.FileSystem | None = None

    @classmethod
    def in_inbox(cls, folder: Folder, run_date: date) -> Archives:
        """List the zip files under ``folder`` as one day's deliveries. Raise if there are none."""
        inbox = open_folder(folder)
        files_df = list_files(folder.spark, inbox, [""]).filter(
            lower("location").endswith(".zip")
        )
        archives_df, archive_count = materialize_with_metric(
            files_df.select(
                xxhash64("location").alias("archive_id"),
                col("location").alias("archive_path"),
                lit(run_date).alias("run_date"),
                expr(
                    "timestampadd(MICROSECOND, modified, TIMESTAMP_NTZ '1970') AS landed_at"
                ),
                lit(None).cast("binary").alias("content"),
            ),
            count("*"),
        )
        if not archive_count:
            raise FileNotFoundError(f"there is no zip archive in {folder.path}")
        return cls(archives_df, inbox)

    def visit(self, df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
        """Apply ``func`` to each row and its byte stream, replacing ``content`` with the output."""
        inbox = self.inbox
        if not inbox:
            return map_file_content(df, func, schema)

        def process_archive(row: dict) -> dict:
            with inbox.open_input_file(row["archive_path"]) as stream:
                return func(row, stream)

        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        return with_values(
            df.drop("content").repartition(num_partitions, "archive_id"),
            process_archive,
            schema,
        )


def unpack_days(
    lake: Lake, archives: Archives, days: Sequence[date] | None = None
) -> DataFrame:
    """Unpack the archives for ``days`` (default: all), then log and return each one's status.

    ``status`` is the first that applies: ``damaged``; ``empty`` (no entries); ``bad_name`` (a
    directory or a path traversal risk); ``replaced`` (superseded by a later archive with the same
    ``file_path``, with ties going to the greater id); ``unpacked``. Archives with one of the first
    three statuses are quarantined with the reason. This job is idempotent.
    """
    archives_df = archives.table
    if days is not None:
        archives_df = archives_df.filter(col("run_date").isin(list(days)))
    validation_df, (run_dates, rejected_count, ignored_count) = materialize_with_metric(
        archives.visit(archives_df, _validate_archive, _VALIDATION_RESULT_SCHEMA),
        F.struct(collect_set("run_date"), count("refusal"), F.sum("ignored_entries")),
    )
    days = list(run_dates) if days is None else days
    if rejected_count or ignored_count:
        log.warning(
            "Refused %d archive(s) and ignored %d further entries",
            rejected_count,
            ignored_count or 0,
        )

    sort_key = F.struct("landed_at", "archive_id")
    valid_by_path = validation_df.filter(isnull("refusal")).groupBy("file_path")
    latest_df = materialize(
        valid_by_path.agg(F.max(sort_key)["archive_id"].alias("archive_id"))
    )
    extract = partial(_extract_archive, open_folder(lake.folder(RAW_ZONE)))
    extracted_df = archives.visit(
        archives_df.join(latest_df, "archive_id"), extract, "stored boolean"
    )
    rejected_df = validation_df.filter(isnotnull("refusal")).select(
        "archive_id", "refusal", "reason"
    )
    quarantine_table = lake.dated_table(ARCHIVE_QUARANTINE)
    extracted_df, _ = run_concurrently(
        lake.spark,
        [
            partial(materialize, extracted_df.select("archive_id", "stored")),
            partial(
                quarantine_table.replace_days,
                archives_df.join(rejected_df, "archive_id"),
                days,
            ),
        ],
    )
    archive_log_df = validation_df.join(extracted_df, "archive_id", "left").selectExpr(
        "archive_id",
        "run_date",
        "coalesce(refusal, if(stored, 'unpacked', 'replaced')) AS status",
        "file_path",
        "ignored_entries",
        "if(stored, size_bytes, NULL) AS size_bytes",
        "if(stored, sha256, NULL) AS sha256",
    )
    return lake.dated_table(ARCHIVE_LOG).replace_days(archive_log_df, days)


def _validate_archive(row: dict, stream: BinaryIO) -> dict:
    try:
        archive = _open_archive(stream)
        if not archive.infolist():
            return {"refusal": "empty", "reason": "no entries"}
        entry, *ignored_entries = archive.infolist()
        if entry.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            raise zipfile.BadZipFile(f"unknown compression {entry.compress_type}")
        digest, size = hashlib.sha256(), 0
        with archive.open(entry) as content:
            while chunk := content.read(2**20):
                digest.update(chunk)
                size += len(chunk)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return {"refusal": "damaged", "reason": repr(error)}
    except OSError as error:
        # A file on disk raises EINVAL when the zip's central directory has an invalid offset.
        if error.errno != errno.EINVAL:
            raise
        return {"refusal": "damaged", "reason": repr(error)}
    name = entry.orig_filename
    if {"", ".", ".."} & set(name.split("/")):
        return {"refusal": "bad_name", "reason": f"the first entry is {name!r}"}
    return {
        "file_path": f"{RAW_ZONE}/{format_run_date(row['run_date'])}/{name}",
        "ignored_entries": len(ignored_entries),
        "size_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _extract_archive(raw_zone_fs: fs.FileSystem, row: dict, stream: BinaryIO) -> dict:
    archive = _open_archive(stream)
    with archive.open(archive.infolist()[0]) as content:
        with landing(raw_zone_fs, row["run_date"], row["file_path"]) as output_file:
            shutil.copyfileobj(content, output_file, 2**20)
    return {"stored": True}


def _open_archive(stream: BinaryIO) -> zipfile.ZipFile:
    """Open a zip archive, buffering it in memory if it is very small.

    The zip reader may seek before the start of such a file, which only a buffer tolerates.
    """
    should_buffer = stream.seek(0, io.SEEK_END) < 1024
    stream.seek(0)
    return zipfile.ZipFile(io.BytesIO(stream.read()) if should_buffer else stream)
