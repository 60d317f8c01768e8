"""Parse raw listings into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from rooftally.functions.cleaning import CLEANING_RULES
from rooftally.schema import CLEAN_SCHEMA, DIRTY_COLUMNS, RAW_SCHEMA, require_schema


def clean_columns(raw: DataFrame, *column_names: str) -> DataFrame:
    """Replace the given free-text columns with their parsed numeric values."""
    return raw.withColumns(
        {name: CLEANING_RULES[name](col(name)) for name in column_names}
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Apply all four cleaning rules and validate the input and output schemas.

    No rows are dropped or merged, and all other columns are unchanged.
    """
    cleaned = clean_columns(require_schema(raw, RAW_SCHEMA), *DIRTY_COLUMNS)
    return require_schema(cleaned, CLEAN_SCHEMA)


def filter_cleaned(cleaned: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly cleaned columns without re-evaluating their cleaning expressions.

    Spark pushes a plain filter below the cleaning projection and re-parses the text for each column
    reference. Filtering on a generator's output blocks this predicate pushdown.
    """
    return (
        cleaned.withColumn("kept", explode(array(condition)))
        .filter("kept")
        .drop("kept")
    )


def compare_raw_and_cleaned(raw: DataFrame, name: str) -> DataFrame:
    """Return a column's raw and cleaned values for each row, for auditing its cleaning rule."""
    text = col(name)
    return raw.select(
        "run_date",
        "house_id",
        text.alias("raw_value"),
        CLEANING_RULES[name](text).alias(name),
    )
