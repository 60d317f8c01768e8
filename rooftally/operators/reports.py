"""The five daily reports on cleaned listings, each grouped by ``run_date``.

Each report has a standalone function that reads only the columns it needs. To build all five in a
single pass over the listings, pass the output of ``digest`` to ``build_daily_reports``.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnan,
    isnotnull,
    isnull,
    lit,
    negative,
    row_number,
    struct,
    when,
)

from rooftally.functions.measures import decade
from rooftally.operators.cleaning import filter_cleaned
from rooftally.operators.years import mean_year, median_year, compute_year_histogram
from rooftally.runtime import union_all
from rooftally.schema import DIRTY_COLUMNS, LISTING_COLUMNS

TOP_REGIONS = 10


def blank_row_count(listings: DataFrame) -> DataFrame:
    """Count rows that are null in all twelve listing columns; ``n`` is 0 for days with none.

    Columns that need no cleaning are filtered first, in the scan, so very few rows are cleaned.
    """
    passthrough_columns = (
        name for name in LISTING_COLUMNS if name not in DIRTY_COLUMNS
    )
    candidates = listings.filter(_all_null(passthrough_columns))
    blank_flags = candidates.select(
        "run_date", _all_null(DIRTY_COLUMNS).alias("is_blank")
    )
    with_all_dates = union_all([blank_flags, listings.select("run_date")])
    return with_all_dates.groupBy("run_date").agg(count_if("is_blank").alias("n"))


def construction_year_stats(listings: DataFrame) -> DataFrame:
    """Compute the mean and exact median construction year."""
    return _year_stats(compute_year_histogram(listings, "run_date"))


def top_regions(listings: DataFrame, limit: int = TOP_REGIONS) -> DataFrame:
    """Return the top regions by listing count, breaking ties by name. Null counts as a region."""
    counts = listings.groupBy("run_date", "region").agg(
        count("*").alias("objects_count")
    )
    return sort_report("top_regions", _top_regions(counts, limit))


def region_square_extremes(listings: DataFrame) -> DataFrame:
    """Return the addresses of each region's smallest and largest building.

    NaN counts as the largest area. Both extremes break ties by ascending address, nulls first.
    """
    with_area = filter_cleaned(
        listings.filter(isnotnull("region")), isnotnull("square")
    )
    extremes = _area_extremes(
        with_area.select("run_date", "region", area_asc_key(), area_desc_key())
    )
    return sort_report("region_square_extremes", extremes)


def buildings_per_decade(listings: DataFrame) -> DataFrame:
    """Count listings per construction decade, excluding those without a year."""
    return sort_report(
        "buildings_per_decade", _decade_counts(listings.withColumn("rows", lit(1)))
    )


def digest(listings: DataFrame) -> DataFrame:
    """Pre-aggregate listings for the five reports into one row per day, region and year."""
    return listings.groupBy("run_date", "region", "maintenance_year").agg(
        count("*").alias("rows"),
        count_if(_all_null(LISTING_COLUMNS)).alias("blank_rows"),
        F.min(area_asc_key()).alias("smallest"),
        F.min(area_desc_key()).alias("largest"),
    )


def build_daily_reports(
    summary: DataFrame, region_limit: int = TOP_REGIONS
) -> dict[str, DataFrame]:
    """Build the five reports from the output of ``digest``, keyed by report name."""
    counts = summary.groupBy("run_date", "region").agg(
        F.sum("rows").alias("objects_count")
    )
    with_area = summary.filter(isnotnull("region") & isnotnull("smallest"))
    return {
        "blank_row_count": summary.groupBy("run_date").agg(
            F.sum("blank_rows").alias("n")
        ),
        "construction_year_stats": _year_stats(summary),
        "top_regions": _top_regions(counts, region_limit),
        "region_square_extremes": _area_extremes(with_area),
        "buildings_per_decade": _decade_counts(summary),
    }


def sort_report(name: str, report: DataFrame) -> DataFrame:
    """Apply the named report's sort order, since tables do not preserve row order."""
    sort_columns = {
        "top_regions": [desc("objects_count"), "region"],
        "region_square_extremes": ["region"],
        "buildings_per_decade": ["decade"],
    }
    return report.orderBy("run_date", *sort_columns.get(name, []))


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five reports into a long-format table of ``report``, ``item`` and ``number``."""
    projections = {
        "blank_row_count": ["'n' AS item", "double(n) AS number"],
        "construction_year_stats": [
            "stack(2, 'mean_year', mean_year, 'median_year', median_year) AS (item, number)"
        ],
        "top_regions": ["region AS item", "double(objects_count) AS number"],
        "buildings_per_decade": [
            "string(decade) AS item",
            "double(count_per_decade) AS number",
        ],
        "region_square_extremes": [
            "region AS item",
            "house_with_min_square",
            "house_with_max_square",
        ],
    }
    return union_all(
        reports[name].selectExpr("run_date", f"'{name}' AS report", *columns)
        for name, columns in projections.items()
    )


def area_asc_key() -> Column:
    """Build a sort key whose minimum has the smallest building's ``address``; null if no area."""
    return when(isnotnull("square"), struct("square", "address")).alias("smallest")


def area_desc_key() -> Column:
    """Build a sort key whose minimum has the largest building's ``address``; null if no area."""
    # Negation reverses the order of all areas except NaN, so a leading flag sorts NaN first.
    key = struct(
        (~isnan("square")).alias("is_number"),
        negative("square").alias("negated"),
        "address",
    )
    return when(isnotnull("square"), key).alias("largest")


def _all_null(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, map(isnull, columns))


def _year_stats(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("run_date").agg(mean_year(), median_year())


def _top_regions(counts: DataFrame, limit: int) -> DataFrame:
    rank_window = Window.partitionBy("run_date").orderBy(
        desc("objects_count"), "region"
    )
    ranked = counts.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= limit).drop("place")


def _area_extremes(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("run_date", "region").agg(
        F.min("smallest")["address"].alias("house_with_min_square"),
        F.min("largest")["address"].alias("house_with_max_square"),
    )


def _decade_counts(histogram: DataFrame) -> DataFrame:
    # Rows without a year sum to null and are dropped after aggregation. A filter on the year
    # itself would be pushed down below the cleaning step and parse every string twice.
    count_with_year = F.sum(when(isnotnull("maintenance_year"), col("rows")))
    return (
        histogram.groupBy("run_date", decade())
        .agg(count_with_year.alias("count_per_decade"))
        .filter(isnotnull("count_per_decade"))
    )
