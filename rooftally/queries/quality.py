"""Data quality checks and corrections for delivered data."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import outliers, quality, spelling
from rooftally.operators.reconciliation import reconcile
from rooftally.sources.tables import read_table


def cleaning_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values that each cleaning rule parses or sets to null."""
    return quality.cleaning_loss_report(read_table(spark, tables_dir, "raw_listings"))


def unparsed_value_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the raw values that fail to parse by format pattern."""
    return quality.unparsed_value_shapes(read_table(spark, tables_dir, "raw_listings"))


def recoverable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find areas and populations unparsed only because of a decimal comma, unit or no-break space."""
    return quality.recoverable_values(read_table(spark, tables_dir, "raw_listings"))


def inferred_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the data type of each free-text numeric column per delivered file."""
    return quality.inferred_column_types(read_table(spark, tables_dir, "raw_listings"))


def snapshot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of each column per raw snapshot."""
    return quality.snapshot_column_profile(
        read_table(spark, tables_dir, "raw_listings")
    )


def repeated_house_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate house ids within a snapshot, whether their rows are identical or conflict."""
    return quality.repeated_house_ids(read_table(spark, tables_dir, "raw_listings"))


def region_volume_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare row counts per region with the previous snapshot to detect incomplete deliveries."""
    return quality.region_volume_gate(read_table(spark, tables_dir, "raw_listings"))


def decade_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the drift in each region's decade distribution since the previous snapshot."""
    return quality.decade_distribution_drift(
        read_table(spark, tables_dir, "staged_listings")
    )


def staged_mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each staged snapshot against the mart."""
    staged_df = read_table(spark, tables_dir, "staged_listings")
    return reconcile(staged_df, read_table(spark, tables_dir, "mart_listings"))


def square_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find floor area outliers within each region."""
    return outliers.square_outliers(read_table(spark, tables_dir, "staged_listings"))


def typical_area_per_resident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each region's typical area per resident and its range, excluding outliers."""
    return outliers.typical_area_per_resident(
        read_table(spark, tables_dir, "staged_listings")
    )


def region_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map region names that differ only in case or whitespace to a canonical spelling."""
    return spelling.find_region_spelling_variants(
        read_table(spark, tables_dir, "raw_listings")
    )


def street_spelling_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest street name corrections based on more frequent spellings in the same locality."""
    return spelling.find_street_spelling_corrections(
        read_table(spark, tables_dir, "raw_listings")
    )


def address_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each distinct address into components and standardize its format."""
    return spelling.standardize_addresses(read_table(spark, tables_dir, "raw_listings"))
