"""Numeric column expressions shared across reports.

Spark orders NaN above every number, including Infinity, so NaN passes a plain ``> 0`` filter.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, pmod, when


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input gives null."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def is_finite_positive(col_name: str) -> Column:
    """Check that a value is finite and positive. Null input gives null."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def exceeds(col_name: str, threshold: float) -> Column:
    """Check that a value is strictly greater than ``threshold``: true for Infinity, false for NaN."""
    return (col(col_name) > threshold) & ~isnan(col_name)


def decade(year_col: str = "maintenance_year") -> Column:
    """Round the year down to a multiple of ten."""
    return (col(year_col) - pmod(year_col, 10)).alias("decade")


def valid_square() -> Column:
    """Return the floor area if it is finite and positive, otherwise null."""
    return when(is_finite_positive("square"), col("square"))


def valid_population() -> Column:
    """Return the number of residents if it is positive, otherwise null."""
    return when(col("population") > 0, col("population"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
