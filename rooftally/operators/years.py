"""Exact construction year statistics computed from a histogram.

A histogram has one row per group and year, with the row count in ``rows``. Years have low
cardinality, so it stays small for any number of listings. Histograms merge by summing their counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile, try_divide, when

from rooftally.functions.measures import sum_or_zero


def compute_year_histogram(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per group and ``maintenance_year``, including rows with a null year."""
    return listings.groupBy(*group_cols, "maintenance_year").agg(
        count("*").alias("rows")
    )


def dated_count() -> Column:
    """Return the number of listings with a non-null year."""
    return sum_or_zero(when(isnotnull("maintenance_year"), col("rows"))).alias(
        "dated_count"
    )


def mean_year() -> Column:
    """Return the mean year, rounded half up to two decimals, or null if there are no years."""
    weighted_sum = F.sum(col("maintenance_year") * col("rows"))
    return F.round(try_divide(weighted_sum, dated_count()), 2).alias("mean_year")


def median_year() -> Column:
    """Return the exact median year, interpolated for even counts, or null if there are no years."""
    return percentile("maintenance_year", 0.5, col("rows")).alias("median_year")
