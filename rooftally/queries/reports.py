"""Reports on the housing stock."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import ranking, regional, reports
from rooftally.operators.cleaning import clean_columns, clean_listings
from rooftally.plans.daily import rank_mart
from rooftally.plans.transform import publish_reports
from rooftally.runtime import make_unique_name
from rooftally.sources.lake import Lake
from rooftally.sources.tables import read_table


def blank_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows in each snapshot whose listing columns are all null after cleaning."""
    return reports.blank_row_count(
        clean_listings(read_table(spark, tables_dir, "raw_listings"))
    )


def construction_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and exact median construction year per snapshot."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return reports.construction_year_stats(clean_columns(raw_df, "maintenance_year"))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten regions with the most listings in each snapshot."""
    return reports.top_regions(read_table(spark, tables_dir, "raw_listings"))


def region_square_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the addresses of the smallest and largest buildings per snapshot and region."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return reports.region_square_extremes(clean_columns(raw_df, "square"))


def buildings_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count buildings per snapshot and construction decade."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return reports.buildings_per_decade(clean_columns(raw_df, "maintenance_year"))


def daily_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five daily reports in one pass over the snapshots and union their tables."""
    cleaned_df = clean_listings(read_table(spark, tables_dir, "raw_listings"))
    return reports.stack_reports(
        publish_reports(Lake.scratch(spark, "reports"), cleaned_df)
    )


def ranked_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 1-based rank and address of the 25 largest mart listings over 60 square metres."""
    view_name = make_unique_name("mart")
    read_table(spark, tables_dir, "mart_listings").createTempView(view_name)
    try:
        return rank_mart(spark, view_name).select("rank", "address")
    finally:
        spark.catalog.dropTempView(view_name)


def largest_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the same addresses as ``ranked_addresses``, largest first, without the rank column."""
    return ranking.rank_by_square(
        read_table(spark, tables_dir, "mart_listings")
    ).select("address")


def largest_houses_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 25 largest houses per region, deduplicated so repeated loads have no effect."""
    return ranking.largest_houses_per_region(
        read_table(spark, tables_dir, "mart_listings")
    )


def region_construction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each region's construction years and compare its median with the snapshot's."""
    raw_df = read_table(spark, tables_dir, "raw_listings")
    return regional.region_construction_profile(
        clean_columns(raw_df, "maintenance_year")
    )


def region_decade_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distribution of each region's buildings by construction decade."""
    return regional.region_decade_shares(
        read_table(spark, tables_dir, "staged_listings")
    )


def top_localities_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three localities with the most listings per snapshot and region."""
    return regional.top_localities_per_region(
        read_table(spark, tables_dir, "raw_listings")
    )


def housing_stock_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up house, area and resident totals by locality, region and snapshot."""
    return regional.housing_stock_totals(
        read_table(spark, tables_dir, "staged_listings")
    )


def service_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate housing statistics per management company."""
    return regional.service_portfolios(read_table(spark, tables_dir, "mart_listings"))


def wall_materials_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract wall materials from the descriptions and aggregate them by construction decade."""
    return regional.wall_materials_by_decade(
        read_table(spark, tables_dir, "mart_listings")
    )
