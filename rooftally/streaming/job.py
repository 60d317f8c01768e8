"""Base class for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rooftally.sources.lake import Lake

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that maintains tables under ``streams/NAME`` in a storage root.

    The checkpoint is stored alongside the tables. On restart, Spark replays the unfinished batch
    with the same id, and every job writes batches idempotently, so no row is lost or duplicated.
    No job uses a watermark, so late data is never dropped.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = lake.folder(f"streams/{self.name}")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    def settings(self) -> dict[str, int]:
        """Return the session config overrides for this stream."""
        return {}

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering a batch at each ``interval``, such as ``"5 minutes"``.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the original values can be restored at once.
        conf = stream_df.sparkSession.conf
        with _START_LOCK, ExitStack() as restore_stack:
            for key, value in self.settings().items():
                restore_stack.callback(conf.set, key, conf.get(key))
                conf.set(key, value)
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
