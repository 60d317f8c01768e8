"""Land source files in the raw zone. File content is processed only on the executors.

A file becomes visible under its final name only once fully written, and landing it again overwrites
it, so tasks can be retried safely and a streaming query can read the zone concurrently.
"""

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from rooftally.operators.days import list_run_dates
from rooftally.sources.blobs import is_hidden, open_folder, whole_file
from rooftally.sources.lake import RAW_ZONE, Lake, format_run_date

# A file with an unsafe path is renamed to this prefix plus a hash of the path. A hidden sidecar
# file stores the original path.
RENAMED_PREFIX = "renamed~"

# Control characters and characters reserved by some file systems or by Hadoop glob patterns.
UNSAFE_CHARACTERS = r'[\x00-\x1f\x7f\\:*?"<>|\[\]{}]'

# File systems limit names to 255 bytes, and object stores limit full paths to 1024 bytes.
MAX_NAME_BYTES = 240
MAX_PATH_BYTES = 700


def land_files(lake: Lake, files_df: DataFrame) -> list[date]:
    """Write each row's ``content`` to the raw folder for its ``run_date``; return those dates."""
    raw_fs = open_folder(lake.folder(RAW_ZONE))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_date, file_path, content in zip(*batch.columns):
                with landing(raw_fs, run_date.as_py(), file_path.as_py()) as file:
                    file.write(content.as_buffer())
            yield batch.select(["run_date"])

    input_df = files_df.select("run_date", "file_path", "content")
    return list_run_dates(input_df.mapInArrow(write_partition, "run_date date"))


@contextmanager
def landing(
    raw_fs: fs.FileSystem, run_date: date, file_path: str
) -> Iterator[pa.NativeFile]:
    """Open a raw zone output stream for an arbitrary ``file_path``, renaming it if unsafe."""
    location = file_path.removeprefix(f"{RAW_ZONE}/")
    if not (
        file_path.startswith(f"{RAW_ZONE}/{format_run_date(run_date)}/")
        and _is_safe_location(location)
    ):
        location = f"{format_run_date(run_date)}/{RENAMED_PREFIX}{hashlib.sha256(file_path.encode()).hexdigest()}"
        with whole_file(raw_fs, _get_sidecar_path(location)) as sidecar:
            sidecar.write(file_path.encode())
    with whole_file(raw_fs, location) as file:
        yield file


def get_delivered_path(raw_fs: fs.FileSystem, location: str) -> str:
    """Return the original delivery path of the raw zone file at ``location``."""
    if not re.fullmatch(f"[0-9]{{8}}/{RENAMED_PREFIX}[0-9a-f]{{64}}", location):
        return f"{RAW_ZONE}/{location}"
    with raw_fs.open_input_file(_get_sidecar_path(location)) as sidecar:
        return sidecar.read().decode()


def _is_safe_location(location: str) -> bool:
    """Check path safety. File names need a dot and folders can't have one, so they never collide."""
    *folders, name = parts = location.split("/")
    return (
        "." in name
        and not any("." in folder for folder in folders)
        and all(0 < len(part.encode()) <= MAX_NAME_BYTES for part in parts)
        and len(location.encode()) <= MAX_PATH_BYTES
        and not is_hidden(location)
        and not re.search(f"{UNSAFE_CHARACTERS}|{RENAMED_PREFIX}", location)
    )


def _get_sidecar_path(location: str) -> str:
    return location.replace("/", "/.") + ".path"
