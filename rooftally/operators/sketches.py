"""Approximate statistics from bounded-size sketches, with documented error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from rooftally.functions.measures import is_finite

PERCENTILES = (5, 25, 50, 75, 95)

FREQUENT_VALUE_COLUMNS = (
    "maintenance_year",
    "square",
    "population",
    "region",
    "locality_name",
    "address",
    "communal_service_id",
)

# 2^15 HyperLogLog registers: at most 32 KB per sketch, and a standard error below 0.6%.
HOUSE_SKETCH_BITS = 15

# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def approx_square_quantiles(
    listings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles of finite floor area per day and region.

    Each is an actual value whose rank is off by at most ``rank_error`` times the group's size.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    area_quantiles = percentile_approx("square", fractions, round(1 / rank_error))
    area_by_percentile = map_from_arrays(lit(list(percentiles)), "squares")
    return (
        listings.filter(is_finite("square"))
        .groupBy("run_date", "region")
        .agg(count("*").alias("row_count"), area_quantiles.alias("squares"))
        .select("*", explode(area_by_percentile).alias("percentile", "square"))
        .select("run_date", "region", "percentile", "row_count", "square")
    )


def house_sketches(listings: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of house ids and exact ``row_count`` per day and region."""
    return (
        listings.filter(isnotnull("house_id"))
        .groupBy("run_date", "region")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("house_id", HOUSE_SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_houses_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct house counts per region from the given sketches."""
    running_window = Window.partitionBy("region").orderBy("run_date")
    return sketches.select(
        "run_date",
        "region",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_houses"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "houses_to_date"
        ),
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = FREQUENT_VALUE_COLUMNS,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of rows, for each of the text ``columns``.

    No such value is missed, none below ``min_share - tolerance`` is reported, and counts are off
    by less than ``tolerance`` times the row count. Only fixed-size sketches are shuffled.
    """
    # A frequent-items sketch with m counters is off by at most 3.5 / m of the rows. Allow half the
    # tolerance for this error on either side, with the threshold at the midpoint.
    num_counters = round(8 / tolerance)
    threshold = min_share - tolerance / 2
    top_k = int(1 / (min_share - tolerance)) + 1

    def build_top_k_sql(column: str) -> str:
        return f"approx_top_k_estimate(approx_top_k_combine(`{column}`, {num_counters}), {top_k})"

    sketches = (
        df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            *(
                expr(f"approx_top_k_accumulate(`{c}`, {num_counters})").alias(c)
                for c in columns
            ),
        )
    )
    return (
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        sketches.groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            *(expr(build_top_k_sql(c)).alias(c) for c in columns),
        )
        .unpivot("rows", list(columns), "column_name", "leaders")
        .select("rows", "column_name", inline("leaders"))
        .filter(isnotnull("item") & (col("count") >= col("rows") * threshold))
        .selectExpr("column_name", "item AS value", "count AS estimated_rows")
    )
