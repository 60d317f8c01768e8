"""Streaming jobs that maintain per-house state.

Each job reduces a batch to one row per key and merges it into an ``UpsertSink``. Conflicts are
resolved by column values, not processing order, so a late-arriving file never overwrites newer data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    nanvl,
    negative,
    struct,
    unix_date,
)

from rooftally.functions.measures import is_finite_positive
from rooftally.operators.cleaning import clean_columns, clean_listings
from rooftally.operators.dedup import select_max_row_per_key
from rooftally.operators.ranking import MIN_SQUARE, RANKING_SIZE, rank_by_square
from rooftally.schema import ATTRIBUTE_COLUMNS, LISTING_COLUMNS
from rooftally.sources.lake import Lake
from rooftally.sources.versioned import VersionedTable
from rooftally.streaming.job import StreamJob
from rooftally.streaming.sinks import UpsertSink


class LatestListings(StreamJob):
    """Maintains the latest cleaned row per house, ordered by run date and then landing time."""

    name = "latest_listings"
    _PRECEDENCE = ("run_date", "landed_at", *ATTRIBUTE_COLUMNS)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._houses = UpsertSink(self.folder / "houses", self._merge)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rows_with_id = stream_df.filter(isnotnull("house_id"))
        return clean_listings(rows_with_id).select("house_id", *self._PRECEDENCE)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._houses.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._houses.read().select(*LISTING_COLUMNS, "run_date")

    def _merge(self, df: DataFrame) -> DataFrame:
        return select_max_row_per_key(df, ["house_id"], self._PRECEDENCE)


class NewHouses(StreamJob):
    """Tracks incoming houses that are not in the mart, with their first and last run dates."""

    name = "new_houses"

    def __init__(self, lake: Lake, mart: DataFrame):
        super().__init__(lake)
        self._known = mart.select("house_id").distinct()
        self._houses = UpsertSink(self.folder / "houses", self._merge)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(isnotnull("house_id")).selectExpr(
            "house_id",
            "run_date AS first_run_date",
            "run_date AS last_run_date",
            "full_address",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate before the anti join so that each join key appears only once.
        self._houses.add(
            self._merge(batch_df).join(self._known, "house_id", "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self._houses.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        earliest = F.min(
            struct("first_run_date", isnull("full_address"), "full_address")
        )
        return df.groupBy("house_id").agg(
            F.min("first_run_date").alias("first_run_date"),
            F.max("last_run_date").alias("last_run_date"),
            earliest["full_address"].alias("full_address"),
        )


class LargestHouses(StreamJob):
    """Ranks distinct houses by their latest area. A correction can drop one from the ranking."""

    name = "largest_houses"

    def __init__(
        self, lake: Lake, limit: int = RANKING_SIZE, min_square: float = MIN_SQUARE
    ):
        super().__init__(lake)
        self.limit = limit
        self.min_square = min_square
        self._houses = UpsertSink(self.folder / "houses", self._merge)
        self._ranking = VersionedTable(self.folder / "ranking")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        square = nanvl("square", lit(None)).alias("square")
        return stream_df.filter(isnotnull("house_id")).select(
            "house_id", "run_date", square, "address"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._houses.add(batch_df, batch_id)
        ranking = self._rank_contenders()
        self._ranking.publish(
            self._rank(self._houses.read()) if ranking is None else ranking
        )
        self._ranking.prune()

    def read(self) -> DataFrame:
        return self._ranking.read()

    def _rank(self, houses: DataFrame) -> DataFrame:
        ranked = rank_by_square(
            houses, self.limit, self.min_square, ["address", "house_id"]
        )
        return ranked.select("rank", "house_id", "address", "square")

    def _rank_contenders(self) -> DataFrame | None:
        """Rank only the houses at or above the smallest area in the previous ranking.

        This usually fills the ranking and avoids merging all houses. Return ``None`` if there is no
        previous cutoff or too few houses meet it, as can happen when ranked areas decrease.
        """
        previous = self._ranking.latest()
        cutoff = (
            previous.read().select(F.min("square")).first()[0] if previous else None
        )
        if cutoff is None:
            return None
        meets_cutoff = col("square") >= cutoff
        candidates = self._houses.read(
            self._houses.stored_rows().filter(meets_cutoff)
        ).filter(meets_cutoff)
        return self._rank(candidates) if candidates.count() >= self.limit else None

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sort_key = struct(
            negative(unix_date("run_date")),
            isnull("square"),
            negative("square"),
            "address",
        )
        latest = min_by(struct("run_date", "square", "address"), sort_key)
        return (
            df.groupBy("house_id").agg(latest.alias("row")).select("house_id", "row.*")
        )


class SquareChanges(StreamJob):
    """Emits an alert for each day on which a house's floor area differs from its last known value.

    A late-arriving file can add, update or retract alerts, so each batch recomputes all alerts for
    the houses it contains.
    """

    name = "square_changes"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._areas = UpsertSink(self.folder / "areas", self._merge_areas)
        self._alerts = UpsertSink(self.folder / "alerts", self._merge_alerts)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        areas = clean_columns(
            stream_df.select("house_id", "run_date", "square"), "square"
        )
        return areas.filter(isnotnull("house_id"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        areas = batch_df.filter(is_finite_positive("square"))
        self._areas.add(areas, batch_id)
        house_window = Window.partitionBy("house_id").orderBy("run_date")
        alert = struct(
            "run_date",
            lag("run_date").over(house_window).alias("previous_run_date"),
            lag("square").over(house_window).alias("previous_square"),
            "square",
        )
        changes = collect_list(expr("if(alert.previous_square != square, alert, NULL)"))
        # One row per house, with at most one alert per day. An empty list retracts earlier alerts.
        updated_alerts = (
            self._areas.read(areas if batch_id > 0 else None)
            .withColumn("alert", alert)
            .groupBy("house_id")
            .agg(lit(batch_id).cast("long").alias("batch_id"), changes.alias("alerts"))
        )
        self._alerts.add(updated_alerts, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read().select("house_id", inline("alerts"))

    @staticmethod
    def _merge_areas(df: DataFrame) -> DataFrame:
        return df.groupBy("house_id", "run_date").agg(F.max("square").alias("square"))

    @staticmethod
    def _merge_alerts(df: DataFrame) -> DataFrame:
        return select_max_row_per_key(df, ["house_id"], ["batch_id", "alerts"])
