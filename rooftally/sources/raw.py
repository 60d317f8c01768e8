"""Reader for the raw zone: CSV files with a header and possibly multi-line quoted fields.

Files are validated from their leading bytes only. Every valid file, regardless of size, is then
read in blocks (see ``rooftally.sources.records``). File names and sizes stay in DataFrames
throughout.
"""

from __future__ import annotations

import codecs
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    startswith,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rooftally.functions.measures import sum_or_zero
from rooftally.runtime import materialize, union_all
from rooftally.schema import LISTING_COLUMNS, RAW_SCHEMA
from rooftally.sources.blobs import (
    split_into_blocks,
    list_files,
    open_folder,
    with_content,
    with_values,
)
from rooftally.sources.lake import RAW_ZONE, Lake, format_run_date, parse_run_date
from rooftally.sources.landing import get_delivered_path
from rooftally.sources.records import align_to_record_boundaries, parse_records

log = logging.getLogger(__name__)

RAW_ENCODING = "UTF-16"
HEADER = ",".join(LISTING_COLUMNS)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Enough for a byte order mark (BOM), the header and a line ending in any encoding.
HEAD_BYTES = 1024

# Approximate size of the file block held in one DataFrame row.
BLOCK_BYTES = 4 * 2**20

# Target workload per task: about this many bytes, or this many small files.
TASK_BYTES = 128 * 2**20
TASK_FILES = 200


@dataclass(frozen=True)
class RawFiles:
    """A manifest of landed files, materialized as a table with one row per file.

    Each row has the file's ``location`` in the zone, the ``file_path`` it was delivered under, and
    its ``run_date``, ``size_bytes``, ``codec`` and ``rejection``. The rejection reason is
    ``empty``, ``bad_encoding`` (a required BOM is missing), ``bad_header`` (the first line is not
    exactly the twelve column names) or null for a valid file.
    """

    zone: fs.FileSystem
    table: DataFrame
    tasks: int
    any_cut: bool

    @classmethod
    def of_days(
        cls, lake: Lake, days: Sequence[date], encoding: str = RAW_ENCODING
    ) -> RawFiles:
        """List and validate the current raw files for ``days``. Raise if a folder is missing."""
        return cls.screen(lake, list_raw_files(lake, days), encoding)

    @classmethod
    def screen(
        cls,
        lake: Lake,
        files: DataFrame,
        encoding: str = RAW_ENCODING,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> RawFiles:
        """Validate the file at each ``location`` in ``files`` and return the manifest.

        ``materialize_fn`` writes the manifest table and reads it back.
        """
        zone_fs = open_folder(lake.folder(RAW_ZONE))
        parallelism = lake.spark.sparkContext.defaultParallelism

        def read_file_info(row: dict) -> dict:
            with zone_fs.open_input_file(row["location"]) as file:
                path = get_delivered_path(zone_fs, row["location"])
                return {
                    "file_path": path,
                    "size_bytes": file.size(),
                    "head": file.read(HEAD_BYTES),
                }

        repartitioned = files.select(
            "location", parse_run_date("location")
        ).repartition(parallelism, "location")
        file_info = with_values(
            repartitioned,
            read_file_info,
            "file_path string, size_bytes long, head binary",
        )
        observation = Observation()
        totals = array(
            count("*"),
            count("rejection"),
            sum_or_zero("size_bytes"),
            count_if(col("size_bytes") > BLOCK_BYTES),
        )
        validated = file_info.withColumns(_validate_header(encoding)).drop("head")
        manifest = materialize_fn(
            validated.observe(observation, totals.alias("totals"))
        )
        num_files, num_rejected, total_bytes, num_multi_block = observation.get[
            "totals"
        ]
        if num_rejected:
            log.warning("Rejected %d of %d landed file(s)", num_rejected, num_files)
        min_tasks = min(math.ceil(total_bytes / BLOCK_BYTES), parallelism)
        num_tasks = max(
            min_tasks, total_bytes // TASK_BYTES + num_files // TASK_FILES + 1
        )
        return cls(zone_fs, manifest, num_tasks, num_multi_block > 0)

    def blocks(self, files: DataFrame) -> DataFrame:
        """Read ``files``, a subset of ``table``, as ``content`` blocks with ``start`` offsets."""
        return with_content(
            split_into_blocks(files, BLOCK_BYTES, self.tasks), self.zone
        ).drop("end")

    def rejected_blocks(self) -> DataFrame:
        """Return quarantine rows: the blocks of each rejected file, with the rejection reason."""
        return self.blocks(self.table.filter(isnotnull("rejection")).drop("codec"))

    def records(self) -> DataFrame:
        """Parse the valid files into records of string fields, with their file metadata.

        A record is flagged as ``ragged`` if it does not have exactly twelve fields.
        """
        valid_files = self.table.filter(isnull("rejection"))
        is_multi_block = col("size_bytes") > BLOCK_BYTES
        ranges = split_into_blocks(valid_files.filter(~is_multi_block), BLOCK_BYTES)
        if self.any_cut:
            blocks = split_into_blocks(
                valid_files.filter(is_multi_block), BLOCK_BYTES, self.tasks
            )
            ranges = union_all([ranges, align_to_record_boundaries(blocks, self.zone)])
        repartitioned = ranges.repartition(self.tasks, "location", "start")
        string_schema = StructType(
            [StructField(name, StringType()) for name in LISTING_COLUMNS]
        )
        # Sorting by location clusters rows by day, so a date filter can prune cached batches.
        return parse_records(
            repartitioned.sortWithinPartitions("location"), self.zone, string_schema
        )


def list_raw_files(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Return ``location`` and ``size_bytes`` for every file in the raw folders of ``days``."""
    for folder in (lake.day_folder(RAW_ZONE, day) for day in days):
        if not folder.exists():
            raise FileNotFoundError(f"nothing has landed in {folder.path}")
    zone_fs = open_folder(lake.folder(RAW_ZONE))
    return list_files(
        lake.spark, zone_fs, sorted({format_run_date(day) for day in days})
    )


def to_raw_listings(records: DataFrame) -> DataFrame:
    """Cast ``records`` to the raw schema, with ``file_path`` and ``run_date`` as leading columns.

    A non-numeric id or coordinate becomes null; the rest of the row is preserved.
    """
    integer_id = when(col("house_id").rlike(r"^[+-]?[0-9]++\z"), col("house_id"))
    typed_columns = (col(field.name).try_cast(field.dataType) for field in RAW_SCHEMA)
    return records.withColumn("house_id", integer_id).select(
        "file_path", "run_date", *typed_columns
    )


def _get_bom_codecs(encoding: str) -> list[tuple[bytes, str]]:
    """Return the BOMs allowed for ``encoding``, each paired with the codec it indicates."""
    codec = codecs.lookup(encoding).name
    if codec in ("utf-16", "utf-32"):
        return [
            (BYTE_ORDER_MARK.encode(variant), variant)
            for variant in (f"{codec}-le", f"{codec}-be")
        ]
    bom_codecs = (
        [(BYTE_ORDER_MARK.encode(codec), codec)] if codec.startswith("utf") else []
    )
    return [*bom_codecs, (b"", codec)]


def _validate_header(encoding: str) -> dict[str, Column]:
    """Derive the ``codec`` and ``rejection`` columns from a file's leading bytes in ``head``."""
    head = col("head")
    codec_matches, has_valid_header = [], lit(False)
    for bom, codec in _get_bom_codecs(encoding):
        codec_matches.append(when(startswith(head, lit(bom)), codec))
        header = bom + HEADER.encode(codec)
        has_valid_header |= head == lit(header)
        for line_ending in ("\n", "\r\n"):
            has_valid_header |= startswith(
                head, lit(header + line_ending.encode(codec))
            )
    detected_codec = coalesce(*codec_matches)
    rejection = (
        when(length(head) == 0, "empty")
        .when(detected_codec.isNull(), "bad_encoding")
        .when(~has_valid_header, "bad_header")
    )
    return {"codec": detected_codec, "rejection": rejection}
