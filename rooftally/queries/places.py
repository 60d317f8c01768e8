"""Geospatial, similarity and entity resolution queries on houses."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import buildings, comparables, spatial
from rooftally.sources.tables import read_table


def map_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute building count, residents and mean year per snapshot and 0.1-degree grid cell."""
    return spatial.compute_grid_density(
        read_table(spark, tables_dir, "staged_listings")
    )


def misplaced_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find houses whose coordinates are invalid or over 50 km from their locality's centre."""
    return spatial.find_misplaced_houses(read_table(spark, tables_dir, "mart_listings"))


def neighbourhood_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, minimum distance and mean year of each house's neighbours within 200 m."""
    return spatial.compute_neighbourhood_profile(
        read_table(spark, tables_dir, "mart_listings")
    )


def built_up_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster houses into contiguous built-up areas using only their coordinates."""
    return spatial.cluster_built_up_areas(
        read_table(spark, tables_dir, "mart_listings")
    )


def comparable_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each house's three closest matches by floor area in the same locality and decade."""
    return comparables.comparable_houses(read_table(spark, tables_dir, "mart_listings"))


def same_building_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group house ids that refer to the same building."""
    return buildings.same_building_groups(
        read_table(spark, tables_dir, "mart_listings")
    )
