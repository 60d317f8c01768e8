"""Detect data entry errors as statistical outliers within a region."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    stddev_samp,
    when,
)

from rooftally.functions.measures import is_finite_positive
from rooftally.operators.quantiles import with_quantiles
from rooftally.operators.skew import split_skewed_groups
from rooftally.runtime import materialize, materialize_with_metric

REGION_DAY_KEYS = ["run_date", "region"]

TRIMMED_SCHEMA = (
    "run_date date, region string, rows_in bigint, rows_kept bigint, rounds int,"
    " typical_ratio double, min_ratio double, max_ratio double"
)


def square_outliers(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return listings whose floor area is an outlier for their region and run date.

    Areas are compared on a log scale. The Tukey fences are ``iqr_multiplier`` interquartile ranges
    beyond the exact quartiles; ``fence_square`` is the crossed fence in square metres.
    """
    log_areas = listings.filter(
        isnotnull("region") & is_finite_positive("square")
    ).select(
        *REGION_DAY_KEYS, "house_id", "address", "square", log("square").alias("size")
    )
    quartiles = {"q1": ("size", 0.25), "q3": ("size", 0.75)}
    margin = (col("q3") - col("q1")) * iqr_multiplier
    lower_fence = col("q1") - margin
    upper_fence = col("q3") + margin
    is_low = col("size") < lower_fence
    return (
        with_quantiles(log_areas, REGION_DAY_KEYS, quartiles, interpolate=True)
        .filter(is_low | (col("size") > upper_fence))
        .withColumn("side", when(is_low, "low").otherwise("high"))
        .withColumn(
            "fence_square", exp(when(is_low, lower_fence).otherwise(upper_fence))
        )
        .drop("size", *quartiles)
    )


def typical_area_per_resident(
    listings: DataFrame, max_stddevs: float = 3.0
) -> DataFrame:
    """Compute each region's floor area per resident, sigma-clipping until no outliers remain.

    Each round removes ratios whose logarithm is more than ``max_stddevs`` sample standard
    deviations from the current mean. ``typical_ratio`` is the geometric mean of the remaining
    ratios. Small groups are each trimmed in a single task, skewed groups by repeated aggregation.
    """
    if max_stddevs < 1:
        raise ValueError(
            "less than one standard deviation could trim a group down to nothing"
        )
    ratios = listings.filter(
        isnotnull("region") & is_finite_positive("square") & (col("population") > 0)
    ).select(*REGION_DAY_KEYS, (col("square") / col("population")).alias("ratio"))
    non_skewed, skewed = split_skewed_groups(ratios, REGION_DAY_KEYS)

    def trim(group: pa.Table) -> pa.Table:
        return _trim_in_memory(group, max_stddevs)

    result = non_skewed.groupBy(*REGION_DAY_KEYS).applyInArrow(trim, TRIMMED_SCHEMA)
    return (
        result
        if skewed is None
        else result.unionByName(_trim_distributed(skewed, max_stddevs))
    )


def _trim_in_memory(group: pa.Table, max_stddevs: float) -> pa.Table:
    ratios = group["ratio"].to_numpy()
    log_ratios = np.log(ratios)
    rounds = 0
    while log_ratios.min() < log_ratios.max():
        is_outlier = np.abs(
            log_ratios - log_ratios.mean()
        ) > max_stddevs * log_ratios.std(ddof=1)
        if not is_outlier.any():
            break
        ratios = ratios[~is_outlier]
        log_ratios = log_ratios[~is_outlier]
        rounds = rounds + 1
    return pa.table(
        {
            **{key: group[key][:1] for key in REGION_DAY_KEYS},
            "rows_in": [group.num_rows],
            "rows_kept": [len(ratios)],
            "rounds": pa.array([rounds], pa.int32()),
            "typical_ratio": [np.exp(log_ratios.mean())],
            "min_ratio": [ratios.min()],
            "max_ratio": [ratios.max()],
        }
    )


def _trim_distributed(ratios: DataFrame, max_stddevs: float) -> DataFrame:
    """Trim outliers from skewed groups without shuffling their rows.

    The remaining ratios always form a contiguous range, so the only state is one summary row per
    group. The state is broadcast, and each round aggregates the rows within the narrowed range.
    """
    ratios = materialize(ratios.withColumn("log_ratio", log("ratio")))
    aggregations = [
        count("*").alias("rows_kept"),
        avg("log_ratio").alias("centre"),
        (stddev_samp("log_ratio") * max_stddevs).alias("reach"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    ]
    has_outliers = expr(
        "ln(min_ratio) < ln(max_ratio)"
        " AND greatest(centre - ln(min_ratio), ln(max_ratio) - centre) > reach"
    )
    group_stats = ratios.groupBy(*REGION_DAY_KEYS).agg(
        count("*").alias("rows_in"), lit(0).alias("rounds"), *aggregations
    )
    while True:
        group_stats, unconverged_count = materialize_with_metric(
            group_stats, count_if(has_outliers)
        )
        if not unconverged_count:
            break
        trimmed = (
            ratios.join(broadcast(group_stats.filter(has_outliers)), REGION_DAY_KEYS)
            .filter(
                "ratio BETWEEN min_ratio AND max_ratio AND abs(log_ratio - centre) <= reach"
            )
            .groupBy(*REGION_DAY_KEYS, "rows_in", (col("rounds") + 1).alias("rounds"))
            .agg(*aggregations)
        )
        group_stats = group_stats.filter(~has_outliers).unionByName(trimmed)
    typical_ratio = exp("centre").alias("typical_ratio")
    return group_stats.select(
        *REGION_DAY_KEYS,
        "rows_in",
        "rows_kept",
        "rounds",
        typical_ratio,
        "min_ratio",
        "max_ratio"
    )
