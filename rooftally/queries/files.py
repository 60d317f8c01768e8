"""Batch jobs that ingest delivered files or archives. Each first lands its input in a storage root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rooftally.operators.days import list_run_dates
from rooftally.plans.daily import run_days
from rooftally.plans.delivery import read_delivery_audit, run_delivery
from rooftally.plans.ingest import ingest_days, validate_days
from rooftally.plans.transform import transform_days
from rooftally.plans.unpack import Archives, unpack_days
from rooftally.runtime import run_concurrently
from rooftally.sources.lake import Lake
from rooftally.sources.landing import land_files
from rooftally.sources.mart import CatalogMart
from rooftally.sources.staged import read_staged
from rooftally.sources.tables import read_table


def raw_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all accepted files and read their records back from the date-partitioned table."""
    lake = Lake.scratch(spark, "ingest")
    return ingest_days(
        lake, land_files(lake, read_table(spark, tables_dir, "raw_files"))
    )


def raw_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all files and return a manifest of statuses, record counts and duplicates."""
    lake = Lake.scratch(spark, "validation")
    return validate_days(
        lake, land_files(lake, read_table(spark, tables_dir, "raw_files"))
    )


def transform_raw_to_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the transform job for each run date and read back the staged output."""
    lake = Lake.scratch(spark, "transform")
    run_dates = land_files(lake, read_table(spark, tables_dir, "raw_files"))
    transform_days(lake, run_dates)
    return read_staged(lake, run_dates)


def daily_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for each date on a copy of the mart; return its ranking and row count."""
    lake = Lake.scratch(spark, "daily")
    mart = CatalogMart.new_in(lake)
    run_dates, _ = run_concurrently(
        spark,
        [
            lambda: land_files(lake, read_table(spark, tables_dir, "raw_files")),
            lambda: mart.append(read_table(spark, tables_dir, "mart_listings")),
        ],
    )
    ranking_df = run_days(lake, run_dates, mart)
    return ranking_df.withColumn("mart_rows", mart.read().select(count("*")).scalar())


def unpack_delivered_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the delivered zip archives into the raw zone and return the status of each."""
    archives = Archives(read_table(spark, tables_dir, "delivered_archives"))
    return unpack_days(Lake.scratch(spark, "unpack"), archives)


def delivery_to_mart_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each run date's zip archives into a copy of the mart and return the daily audit log."""
    lake = Lake.scratch(spark, "delivery")
    mart = CatalogMart.new_in(lake)
    mart.append(read_table(spark, tables_dir, "mart_listings"))
    archives = Archives(read_table(spark, tables_dir, "delivered_archives"))
    for run_date in list_run_dates(archives.table):
        run_delivery(spark, lake.root, run_date, archives, mart)
    return read_delivery_audit(lake)
