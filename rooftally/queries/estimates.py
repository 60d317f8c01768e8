"""Approximate queries based on sketches, sampling or trained models."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import anomalies, construction_year, population, region, segments
from rooftally.operators import sampling, sketches
from rooftally.plans.summaries import estimate_distinct_houses, store_house_sketches
from rooftally.sources.lake import Lake
from rooftally.sources.tables import read_table


def approx_square_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the approximate median and spread of floor area per snapshot and region."""
    return sketches.approx_square_quantiles(
        read_table(spark, tables_dir, "staged_listings")
    )


def approx_distinct_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch per day and region, and estimate distinct houses using only the sketches."""
    lake = Lake.scratch(spark, "sketches")
    store_house_sketches(lake, read_table(spark, tables_dir, "raw_listings"))
    return estimate_distinct_houses(lake)


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent names and placeholder values across all raw snapshots."""
    return sketches.approx_frequent_values(
        read_table(spark, tables_dir, "raw_listings")
    )


def region_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a reproducible 2% random sample of houses, stratified by region."""
    return sampling.region_audit_sample(read_table(spark, tables_dir, "mart_listings"))


def estimate_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each house's resident count from its area, age and region."""
    model_dir = Lake.scratch(spark, "models").folder("population")
    return population.estimate_population(
        read_table(spark, tables_dir, "mart_listings"), model_dir
    )


def estimate_construction_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each house's construction year from its description."""
    model_dir = Lake.scratch(spark, "models").folder("construction_year")
    mart_df = read_table(spark, tables_dir, "mart_listings")
    return construction_year.estimate_construction_year(mart_df, model_dir)


def estimate_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each house's region from its coordinates."""
    model_dir = Lake.scratch(spark, "models").folder("region")
    return region.estimate_region(
        read_table(spark, tables_dir, "mart_listings"), model_dir
    )


def building_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster houses into six segments by age, size and occupancy."""
    model_dir = Lake.scratch(spark, "models").folder("segmentation")
    return segments.building_segments(
        read_table(spark, tables_dir, "mart_listings"), model_dir
    )


def suspicious_listing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each house's combination of attributes."""
    return anomalies.suspicious_listing_scores(
        read_table(spark, tables_dir, "mart_listings")
    )
