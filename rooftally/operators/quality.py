"""Data quality checks to run on incoming snapshots before downstream use."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from rooftally.functions.cleaning import CLEANING_RULES, PLACEHOLDER
from rooftally.functions.measures import sum_or_zero
from rooftally.functions.rows import concat_matching_names
from rooftally.functions.text import mask_digit_runs
from rooftally.operators.cleaning import filter_cleaned
from rooftally.operators.days import compare_with_previous_snapshot, list_run_dates
from rooftally.operators.regional import region_decade_counts
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize
from rooftally.schema import (
    ATTRIBUTE_COLUMNS,
    DIRTY_COLUMNS,
    LISTING_COLUMNS,
    RAW_SCHEMA,
)

# Strings that schema inference would read as a 64-bit integer and as any number, respectively.
INTEGER_TEXT = r"^[+-]?[0-9]{1,18}\z"
NUMBER_TEXT = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Unambiguous notations that the cleaning rules reject, as (pattern, replacement) pairs. A comma
# before exactly three digits could be a thousands separator, so it is left unchanged.
NOTATIONS = {
    "no_break_space": (r"[\xa0\x{202f}]", " "),
    "unit": (r"(?iu)(?:кв\.? ?м|м[²2]|чел(?:овек)?)\.? *\z", ""),
    "decimal_comma": (r"(?<=[0-9]),(?=[0-9]{1,2} *\z)", "."),
}

TEXT_COLUMNS = tuple(
    field.name for field in RAW_SCHEMA if field.dataType == StringType()
)

# Length of a SHA-256 hex digest. Strings of at least this many bytes are compared by their digest.
DIGEST_BYTES = 64


def _explode_per_column(
    columns: Sequence[str], build_fields: Callable[[str], dict[str, Column]]
) -> Column:
    """Generate one row per column, with ``column_name`` and the fields from ``build_fields``."""
    entries = (
        struct(
            lit(name).alias("column_name"),
            *(value.alias(field) for field, value in build_fields(name).items()),
        )
        for name in columns
    )
    return inline(array(*entries))


def _find_unparsed_values(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct unparsed ``text`` values, with row count and first run date."""

    def get_unparsed_text(name: str) -> dict[str, Column]:
        return {"text": when(CLEANING_RULES[name](col(name)).isNull(), col(name))}

    return (
        raw.select("run_date", _explode_per_column(columns, get_unparsed_text))
        .filter(isnotnull("text"))
        .groupBy("column_name", "text")
        .agg(count("*").alias("rows"), F.min("run_date").alias("run_date"))
    )


def cleaning_loss_report(raw: DataFrame) -> DataFrame:
    """Count missing, placeholder, parsed and unparsed values per run date and cleaned column."""

    def count_outcomes(name: str) -> dict[str, Column]:
        text = col(name)
        return {
            "rows": count("*"),
            "missing": count_if(text.isNull() | (trim(text) == "")),
            "placeholder": count_if(text == PLACEHOLDER),
            "parsed": count(f"clean_{name}"),
        }

    cleaned = {
        f"clean_{name}": rule(col(name)) for name, rule in CLEANING_RULES.items()
    }
    return (
        raw.withColumns(cleaned)
        .groupBy("run_date")
        .agg(_explode_per_column(DIRTY_COLUMNS, count_outcomes))
        .withColumn("unparsed", expr("rows - missing - placeholder - parsed"))
        .withColumn("unparsed_share", expr("unparsed / rows"))
        .drop("rows")
    )


def unparsed_value_shapes(raw: DataFrame) -> DataFrame:
    """Group unparsed values by digit-masked pattern to help identify missing cleaning rules."""
    unparsed = _find_unparsed_values(raw, DIRTY_COLUMNS)
    return unparsed.groupBy("column_name", mask_digit_runs("text").alias("shape")).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("distinct_values"),
        F.min("text").alias("example"),
        F.min("run_date").alias("first_run_date"),
    )


def recoverable_values(raw: DataFrame) -> DataFrame:
    """Map area and population strings rejected only for their notation to their numeric values.

    ``notations`` lists the ``NOTATIONS`` entries that were applied. Join on the raw value to use
    the result. The cleaning rules are left unchanged so that reports stay comparable over time.
    """
    columns = ("square", "population")
    unparsed = _find_unparsed_values(raw, columns).withColumnRenamed(
        "text", "raw_value"
    )
    normalized, notation_matches = col("raw_value"), {}
    for notation, (pattern, replacement) in NOTATIONS.items():
        notation_matches[notation] = normalized.rlike(pattern)
        unparsed = unparsed.withColumn(
            notation, regexp_replace(normalized, pattern, replacement)
        )
        normalized = col(notation)
    numbers = (
        when(col("column_name") == c, CLEANING_RULES[c](normalized)) for c in columns
    )
    recovered = unparsed.select(
        "column_name",
        "raw_value",
        coalesce(*numbers).alias("number"),
        concat_matching_names(notation_matches).alias("notations"),
        col("rows").alias("row_count"),
    )
    return filter_cleaned(recovered, isnotnull("number"))


def inferred_column_types(raw: DataFrame) -> DataFrame:
    """Infer the type of each free-text numeric column per source file to detect schema drift."""

    def count_value_types(name: str) -> dict[str, Column]:
        text = col(name)
        integer_count = count_if(text.rlike(INTEGER_TEXT))
        numeric_count = count_if(text.rlike(NUMBER_TEXT))
        return {
            "integer_values": integer_count,
            "decimal_values": numeric_count - integer_count,
            "text_values": count_if(text != "") - numeric_count,
        }

    widest_type = (
        when(col("text_values") > 0, "string")
        .when(col("decimal_values") > 0, "double")
        .when(col("integer_values") > 0, "bigint")
        .otherwise("empty")
    )
    counts = raw.groupBy("run_date", "source_file").agg(
        _explode_per_column(DIRTY_COLUMNS, count_value_types)
    )
    return counts.withColumn("inferred_type", widest_type)


def snapshot_column_profile(raw: DataFrame) -> DataFrame:
    """Profile raw columns per run date: null, exact distinct and empty counts, and max length."""

    def build_typed_fields(name: str) -> dict[str, Column]:
        field_types = {"whole": LongType(), "real": DoubleType(), "text": StringType()}
        return {
            field: (
                col(name)
                if RAW_SCHEMA[name].dataType == dtype
                else lit(None).cast(dtype)
            )
            for field, dtype in field_types.items()
        }

    short_text = when(octet_length("text") < DIGEST_BYTES, col("text"))
    value_counts = (
        raw.select("run_date", _explode_per_column(LISTING_COLUMNS, build_typed_fields))
        .withColumns(
            {"length": length("text"), "text": short_text.otherwise(sha2("text", 256))}
        )
        .groupBy("run_date", "column_name", "whole", "real", "text")
        .agg(count("*").alias("rows"), F.max("length").alias("length"))
    )
    is_null = isnull("whole") & isnull("real") & isnull("text")
    empty_count = sum_or_zero(when(col("length") == 0, col("rows")))
    return value_counts.groupBy("run_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(is_null, col("rows"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(col("column_name").isin(*TEXT_COLUMNS), empty_count).alias("empty_count"),
        F.max("length").alias("max_length"),
    )


def repeated_house_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate house ids in each snapshot and the columns on which their rows conflict."""
    keys = ["run_date", "house_id"]
    listings_with_id = raw.filter(isnotnull("house_id"))
    # Most ids are unique. Find duplicates on a narrow projection to limit the costly comparison.
    duplicate_ids = materialize(
        listings_with_id.groupBy(*keys)
        .agg(
            count("*").alias("row_count"), count_distinct("source_file").alias("files")
        )
        .filter(col("row_count") > 1)
    )
    versions = lookup(
        listings_with_id.select("run_date", *LISTING_COLUMNS), duplicate_ids, keys
    ).distinct()

    def has_conflict(name: str) -> Column:
        return expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")

    return versions.groupBy(*duplicate_ids.columns).agg(
        count("*").alias("versions"),
        concat_matching_names(
            {name: has_conflict(name) for name in ATTRIBUTE_COLUMNS}
        ).alias("differing_columns"),
    )


def region_volume_gate(listings: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Flag regions whose row count is below ``min_ratio`` times that of the previous snapshot."""
    counts = listings.groupBy("run_date", "region").agg(count("*").alias("rows"))
    return compare_with_previous_snapshot(
        counts, list_run_dates(listings), "region"
    ).withColumns(
        {
            "ratio": try_divide("current_rows", "previous_rows"),
            "failed": col("current_rows") < col("previous_rows") * min_ratio,
        }
    )


def decade_distribution_drift(listings: DataFrame) -> DataFrame:
    """Measure each region's decade distribution drift since the previous snapshot, from 0 to 1.

    Construction years should not change, so a high ``drift`` (the total variation distance) means
    that years were defaulted or corrupted.
    """
    keys = ["run_date", "region", "previous_run_date"]
    decade_counts = compare_with_previous_snapshot(
        region_decade_counts(listings), list_run_dates(listings), "region", "decade"
    )

    def share(name: str) -> Column:
        return try_divide(name, F.sum(name).over(Window.partitionBy(*keys)))

    return (
        decade_counts.withColumn(
            "shift", F.abs(share("current_rows") - share("previous_rows"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("previous_rows").alias("previous_rows"),
            F.sum("current_rows").alias("current_rows"),
            least(F.sum("shift") / 2, lit(1.0)).alias("drift"),
        )
        .filter("previous_rows > 0 AND current_rows > 0")
    )
