"""Queries that apply the cleaning rules to the raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import cleaning
from rooftally.schema import LISTING_COLUMNS
from rooftally.sources.tables import read_table


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned, typed listings used by every report and load."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return cleaning.clean_listings(raw_df).select("run_date", *LISTING_COLUMNS)


def clean_maintenance_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and parsed construction year for each row."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return cleaning.compare_raw_and_cleaned(raw_df, "maintenance_year")


def clean_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and parsed floor area for each row."""
    return cleaning.compare_raw_and_cleaned(
        read_table(spark, tables_dir, "raw_listings"), "square"
    )


def clean_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw resident count and its parsed integer value for each row."""
    return cleaning.compare_raw_and_cleaned(
        read_table(spark, tables_dir, "raw_listings"), "population"
    )


def clean_communal_service_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each row's raw and parsed company id; only plain numeric strings are parsed."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return cleaning.compare_raw_and_cleaned(raw_df, "communal_service_id")
