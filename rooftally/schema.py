"""Schemas for the twelve listing columns in each zone.

Types are never inferred from the data: a column's type must not change on a day when it is all
null or happens to contain only digits.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CLEAN_SCHEMA = StructType(
    [
        StructField("house_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("maintenance_year", IntegerType()),
        StructField("square", DoubleType()),
        StructField("population", IntegerType()),
        StructField("region", StringType()),
        StructField("locality_name", StringType()),
        StructField("address", StringType()),
        StructField("full_address", StringType()),
        StructField("communal_service_id", DoubleType()),
        StructField("description", StringType()),
    ]
)

LISTING_COLUMNS = tuple(CLEAN_SCHEMA.names)

# Non-key columns that describe a house.
ATTRIBUTE_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "house_id")

# Numeric columns that the source register delivers as free text.
DIRTY_COLUMNS = ("maintenance_year", "square", "population", "communal_service_id")

RAW_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if f.name in DIRTY_COLUMNS else f
        for f in CLEAN_SCHEMA
    ]
)

MART_SCHEMA = StructType(
    [
        StructField(f.name, f.dataType, nullable=f.name != "house_id")
        for f in CLEAN_SCHEMA
    ]
)

# The mart stores these columns as unsigned 32- and 16-bit integers. Bounds are inclusive.
MART_RANGES = {
    "house_id": (0, 4_294_967_295),
    "maintenance_year": (0, 65_535),
    "population": (0, 65_535),
}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a DataFrame or has the wrong type."""


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(
        [*schema, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate column names and types and return ``df``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df
