"""Streaming jobs that ingest delivered rows exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rooftally.functions.mart_rules import fits_mart
from rooftally.functions.rows import fingerprint
from rooftally.operators.cleaning import clean_listings
from rooftally.operators.days import list_run_dates
from rooftally.operators.dedup import deduplicate_new_rows
from rooftally.plans.load import unfit_rows
from rooftally.runtime import materialize_with_metric, persisted
from rooftally.schema import CLEAN_SCHEMA, RAW_SCHEMA
from rooftally.sources import raw
from rooftally.sources.lake import RAW_ZONE, Lake, file_location
from rooftally.sources.raw import RAW_ENCODING, RawFiles
from rooftally.streaming.job import StreamJob
from rooftally.streaming.sinks import AppendSink

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FilesToMart(StreamJob):
    """Cleans and validates each file that lands in the raw zone, and appends its rows to a mart.

    Also maintains a manifest of the files in each batch, and quarantine tables for rejected files
    and for rows that violate the mart's constraints.
    """

    name = "files_to_mart"

    def __init__(
        self, lake: Lake, encoding: str = RAW_ENCODING, files_per_batch: int = 10_000
    ):
        super().__init__(lake)
        self.encoding = encoding
        self.files_per_batch = files_per_batch
        self.files = AppendSink(self.folder / "files")
        self.mart = AppendSink(self.folder / "mart")
        self.rejected_files = AppendSink(self.folder / "quarantine/files")
        self.rejected_rows = AppendSink(self.folder / "quarantine/rows")

    def landed_files(self) -> DataFrame:
        """Return the input stream, which emits each file location under ``raw/yyyymmdd`` once."""
        zone = self.lake.folder(RAW_ZONE)
        return (
            self.lake.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            # By default Spark ignores files more than a week older than the newest file.
            .options(maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d")
            .load((zone / ("[0-9]" * 8)).path, recursiveFileLookup=True)
            .select(file_location(zone))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("location")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_manifest = partial(self.files.add, batch_id=batch_id)
        raw_files = RawFiles.screen(self.lake, batch_df, self.encoding, write_manifest)
        self.rejected_files.add(raw_files.rejected_blocks(), batch_id)
        with persisted(
            clean_listings(raw.to_raw_listings(raw_files.records()))
        ) as listings:
            self.rejected_rows.add(unfit_rows(listings), batch_id)
            self.mart.add(listings.filter(fits_mart()), batch_id)

    def read(self) -> DataFrame:
        lineage_schema = StructType.fromDDL("file_path string, run_date date")
        return self.mart.read(StructType([*lineage_schema, *CLEAN_SCHEMA]))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        mart = super().catch_up(stream_df)
        self.sweep_empty_files()
        return mart

    def sweep_empty_files(self) -> None:
        """Quarantine each zero-byte file once, since the stream emits no row for such files.

        The raw zone is listed on the executors. Results are stored as batches with negative ids.
        """
        empty_files = raw.list_raw_files(self.lake, self.lake.days(RAW_ZONE)).filter(
            "size_bytes = 0"
        )
        quarantined = self.rejected_files.read(StructType.fromDDL("location string"))
        new_files, count = materialize_with_metric(
            empty_files.join(quarantined, "location", "left_anti"), F.count("*")
        )
        if count:
            batch_dirs = self.rejected_files.folder.names()
            num_sweeps = sum(name.startswith("batch_id=-") for name in batch_dirs)
            raw_files = RawFiles.screen(self.lake, new_files, self.encoding)
            self.rejected_files.add(raw_files.rejected_blocks(), -1 - num_sweeps)


class DeduplicatedDeliveries(StreamJob):
    """Deduplicates raw rows within each snapshot, however often or late they are redelivered.

    The output table serves as the deduplication state. A batch is checked only against the
    fingerprints for its own run dates, which avoids the unbounded growth of a state store without
    a watermark. Large numbers of duplicates are collapsed before the shuffle.
    """

    name = "first_deliveries"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._table = AppendSink(self.folder / "rows", partition_by=["run_date"])
        self._schema = StructType([*StructType.fromDDL("run_date date"), *RAW_SCHEMA])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self._table.read(
            StructType.fromDDL("fingerprint binary, run_date date"), batch_id
        )
        if batch_id > 0:
            existing = existing.filter(col("run_date").isin(list_run_dates(batch_df)))
        self._table.add(
            deduplicate_new_rows(
                batch_df.select("*", fingerprint(self._schema)), existing
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read(self._schema)
