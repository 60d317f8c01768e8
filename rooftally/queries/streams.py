"""Streaming jobs, each run until it has processed its entire input table."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.sources.lake import Lake
from rooftally.sources.landing import land_files
from rooftally.sources.tables import read_table, stream_table
from rooftally.streaming.deliveries import FilesToMart, DeduplicatedDeliveries
from rooftally.streaming.houses import (
    LargestHouses,
    LatestListings,
    NewHouses,
    SquareChanges,
)
from rooftally.streaming.monitors import ArrivalQuality, RegionReports


def stream_files_to_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land ``raw_files`` in the raw zone, stream them into the mart and return its contents."""
    lake = Lake.scratch(spark, "stream")
    land_files(lake, read_table(spark, tables_dir, "raw_files"))
    job = FilesToMart(lake)
    return job.catch_up(job.landed_files())


def stream_drop_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the raw rows within each snapshot."""
    job = DeduplicatedDeliveries(Lake.scratch(spark, "stream"))
    return job.catch_up(stream_table(spark, tables_dir, "raw_listings"))


def stream_current_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest cleaned record for each house."""
    job = LatestListings(Lake.scratch(spark, "stream"))
    return job.catch_up(stream_table(spark, tables_dir, "raw_listings"))


def stream_region_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute counts, mean year, and minimum and maximum area per snapshot and region."""
    job = RegionReports(Lake.scratch(spark, "stream"))
    return job.catch_up(stream_table(spark, tables_dir, "raw_listings"))


def stream_arrival_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count delivered rows per hour: total, late, missing an id and missing an area."""
    job = ArrivalQuality(Lake.scratch(spark, "stream"))
    return job.catch_up(stream_table(spark, tables_dir, "raw_listings"))


def stream_largest_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 25 largest distinct houses by current floor area."""
    job = LargestHouses(Lake.scratch(spark, "stream"))
    return job.catch_up(stream_table(spark, tables_dir, "staged_listings"))


def stream_new_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return incoming houses that are not yet in the mart."""
    job = NewHouses(
        Lake.scratch(spark, "stream"), read_table(spark, tables_dir, "mart_listings")
    )
    return job.catch_up(stream_table(spark, tables_dir, "raw_listings"))


def stream_square_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit alerts for floor areas that changed between snapshots."""
    job = SquareChanges(Lake.scratch(spark, "stream"))
    return job.catch_up(stream_table(spark, tables_dir, "raw_listings"))
