"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    when,
)

from rooftally.operators.skew import split_skewed_groups
from rooftally.runtime import materialize, materialize_with_metric

HISTOGRAM_BINS = 8192

QuantileSpecs = Mapping[str, tuple[str, float]]


def with_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: QuantileSpecs, *, interpolate: bool
) -> DataFrame:
    """Add columns with the exact quantiles of each row's group.

    ``quantiles`` maps each output column to a source column of finite numbers and a fraction. The
    quantile is at position ``fraction * (n - 1)`` of the sorted values. A position between two
    values is interpolated linearly if ``interpolate`` is set; otherwise the lower value is used.

    Each non-skewed group is sorted in one task. Skewed groups are never shuffled to a single task:
    their quantiles are computed by histogram search and joined back with a broadcast join.
    """
    keys = list(keys)
    non_skewed, skewed = split_skewed_groups(df, keys)
    result = _quantiles_by_sorting(non_skewed, keys, quantiles, interpolate)
    if skewed is None:
        return result
    skewed_quantiles = _quantiles_by_histogram(skewed, keys, quantiles, interpolate)
    return result.unionByName(skewed.join(broadcast(skewed_quantiles), keys))


def _interpolate_quantile(
    position: Column, lower: Column, upper: Column, interpolate: bool
) -> Column:
    return (
        lower + (position - floor(position)) * (upper - lower) if interpolate else lower
    )


def _quantiles_by_sorting(
    df: DataFrame, keys: list[str], quantiles: QuantileSpecs, interpolate: bool
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    rank_columns = {
        f"{column}_place": row_number().over(group_window.orderBy(column)) - 1
        for column, _ in quantiles.values()
    }
    ranked = df.withColumns(
        {"last_place": count("*").over(group_window) - 1, **rank_columns}
    )

    def compute_quantile(column: str, fraction: float) -> Column:
        position = col("last_place") * fraction
        lower, upper = (
            F.max(when(col(f"{column}_place") == rank, col(column))).over(group_window)
            for rank in (floor(position), ceil(position))
        )
        return _interpolate_quantile(position, lower, upper, interpolate)

    return ranked.select(
        *df.columns,
        *(compute_quantile(*spec).alias(name) for name, spec in quantiles.items()),
    )


def _quantiles_by_histogram(
    df: DataFrame, keys: list[str], quantiles: QuantileSpecs, interpolate: bool
) -> DataFrame:
    """Return one row of quantiles per skewed group, using iterative histogram refinement.

    Each search range ``[low, high]`` contains the value at a target rank (``place``) and tracks the
    number of values ``below`` the range. There are at most two ranges per quantile and group.
    """
    columns = sorted({column for column, _ in quantiles.values()})
    # Scan the input once. Later passes read only the distinct values and their counts.
    value_counts = materialize(
        df.unpivot(keys, columns, "column", "value")
        .groupBy(*keys, "column", "value")
        .count()
    )
    spec_structs = (
        expr(
            f"struct('{name}' AS quantile, '{column}' AS of_column, {fraction}D AS fraction)"
        )
        for name, (column, fraction) in quantiles.items()
    )
    search_ranges = (
        value_counts.groupBy(*keys, "column")
        .agg(*_range_aggregates())
        .select("*", inline(array(*spec_structs)))
        .filter(col("column") == col("of_column"))
        .withColumn("position", (col("rows") - 1) * col("fraction"))
        .drop("rows", "of_column", "fraction")
        .withColumn("place", explode(sequence(floor("position"), ceil("position"))))
        .withColumn("below", lit(0).cast("long"))
    )
    is_pending = col("low") < col("high")
    while True:
        search_ranges, num_pending = materialize_with_metric(
            search_ranges, count_if(is_pending)
        )
        if not num_pending:
            break
        narrowed = _narrow_search_ranges(
            value_counts, search_ranges.filter(is_pending), keys
        )
        search_ranges = search_ranges.filter(~is_pending).unionByName(narrowed)

    quantile = _interpolate_quantile(
        first("position"), F.min("low"), F.max("low"), interpolate
    )
    return search_ranges.groupBy(*keys).pivot("quantile", list(quantiles)).agg(quantile)


def _narrow_search_ranges(
    value_counts: DataFrame, search_ranges: DataFrame, keys: list[str]
) -> DataFrame:
    """Narrow each search range to the histogram bin that contains its target rank."""
    search_keys = [*keys, "column", "quantile", "position", "place"]
    normalized_value = (col("value") - col("low")) / (col("high") - col("low"))
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*search_keys).orderBy("bin")
    )
    return (
        value_counts.join(broadcast(search_ranges), [*keys, "column"])
        .filter("value BETWEEN low AND high")
        .groupBy(
            *search_keys, "below", floor(normalized_value * HISTOGRAM_BINS).alias("bin")
        )
        .agg(*_range_aggregates())
        .withColumn("below", col("below") + cumulative_count - col("rows"))
        .filter("below <= place AND place < below + rows")
        .drop("bin", "rows")
    )


def _range_aggregates() -> list[Column]:
    return [
        F.sum("count").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
