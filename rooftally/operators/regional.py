"""Housing stock aggregates by region, locality and managing company. Names are matched exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    get,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    negative,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from rooftally.functions.descriptions import floors, walls
from rooftally.functions.measures import (
    decade,
    is_finite,
    sum_or_zero,
    valid_population,
    valid_square,
)
from rooftally.operators.dedup import deduplicate_houses
from rooftally.operators.years import (
    dated_count,
    mean_year,
    median_year,
    compute_year_histogram,
)
from rooftally.runtime import union_all

LOCALITY_DAY_KEYS = ["run_date", "region", "locality_name"]
ROLLUP_LEVELS = ["locality", "region", "all"]


def region_construction_profile(listings: DataFrame) -> DataFrame:
    """Compute construction year statistics per region, including the gap to the snapshot median."""
    histogram = compute_year_histogram(listings, "run_date", "region")
    profiles = histogram.groupingSets(
        [["run_date", "region"], ["run_date"]], "run_date", "region"
    ).agg(
        grouping("region").cast("boolean").alias("whole_day"),
        F.sum("rows").alias("objects_count"),
        dated_count(),
        F.min("maintenance_year").alias("oldest_year"),
        F.max("maintenance_year").alias("newest_year"),
        mean_year(),
        median_year(),
    )
    snapshot_median = F.max(when(col("whole_day"), col("median_year")))
    median_gap = col("median_year") - snapshot_median.over(
        Window.partitionBy("run_date")
    )
    return (
        profiles.withColumn("median_gap", median_gap)
        .filter("NOT whole_day")
        .drop("whole_day")
    )


def region_decade_counts(listings: DataFrame) -> DataFrame:
    """Count ``rows`` per day, region and decade, excluding listings with a null region or year."""
    valid_listings = listings.filter(
        isnotnull("region") & isnotnull("maintenance_year")
    )
    return valid_listings.groupBy("run_date", "region", decade()).agg(
        count("*").alias("rows")
    )


def region_decade_shares(listings: DataFrame) -> DataFrame:
    """Compute the share and cumulative share of each region's buildings by construction decade."""
    region_window = Window.partitionBy("run_date", "region")
    total = F.sum("rows").over(region_window)
    return region_decade_counts(listings).select(
        "run_date",
        "region",
        "decade",
        col("rows").alias("buildings"),
        (col("rows") / total).alias("share"),
        (F.sum("rows").over(region_window.orderBy("decade")) / total).alias(
            "cumulative_share"
        ),
    )


def top_localities_per_region(listings: DataFrame, limit: int = 3) -> DataFrame:
    """Return each region's top localities by listing count, with their share of its total."""
    region_keys = ["run_date", "region"]
    counts = (
        listings.filter(isnotnull("region") & isnotnull("locality_name"))
        .groupBy(*region_keys, "locality_name")
        .agg(count("*").alias("objects_count"))
    )
    # Aggregate the totals separately: a second window function would prevent Spark from applying
    # the per-region top-N limit before the shuffle.
    totals = counts.groupBy(*region_keys).agg(
        F.sum("objects_count").alias("region_count")
    )
    rank_window = Window.partitionBy(*region_keys).orderBy(
        desc("objects_count"), "locality_name"
    )
    top_n = counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= limit
    )
    share = col("objects_count") / col("region_count")
    return top_n.join(totals, region_keys).select(
        *region_keys,
        "rank",
        "locality_name",
        "objects_count",
        share.alias("region_share"),
    )


def housing_stock_totals(listings: DataFrame) -> DataFrame:
    """Roll up houses, floor area and residents by locality, region and snapshot.

    ``level`` distinguishes subtotals from groups with a null name. Area per resident uses only
    listings with both a valid area and a valid population. Subtotals are computed from locality
    aggregates, which avoids replicating every listing for each grouping set.
    """
    area = valid_square()
    population = valid_population()
    locality_sums = listings.groupBy(*LOCALITY_DAY_KEYS).agg(
        count("*").alias("rows"),
        F.sum(area).alias("area"),
        F.sum(population).alias("people"),
        F.sum(when(isnotnull(population), area)).alias("inhabited_area"),
        F.sum(when(isnotnull(area), population)).alias("housed_people"),
    )
    locality_stats = union_all([locality_sums, _count_houses_per_locality(listings)])
    level_index = bit_count(grouping_id())
    totals = locality_stats.groupingSets(
        [LOCALITY_DAY_KEYS, LOCALITY_DAY_KEYS[:2], LOCALITY_DAY_KEYS[:1]],
        *LOCALITY_DAY_KEYS,
    ).agg(
        get(lit(ROLLUP_LEVELS), level_index).alias("level"),
        sum_or_zero("rows").alias("objects_count"),
        get(
            array(*(sum_or_zero(f"for_{level}") for level in ROLLUP_LEVELS)),
            level_index,
        ).alias("houses"),
        sum_or_zero("area").alias("total_square"),
        sum_or_zero("people").alias("residents"),
        (F.sum("inhabited_area") / F.sum("housed_people")).alias("square_per_resident"),
    )
    return totals.select("run_date", "level", *totals.drop("run_date", "level").columns)


def _count_houses_per_locality(listings: DataFrame) -> DataFrame:
    """Compute each locality's contribution to the distinct house count at each rollup level.

    A house listed in several localities counts towards a region only in its first locality there,
    in sort order, and towards the snapshot only in its first overall. Locations are deduplicated
    per house, so repeated rows do not grow the collected array.
    """
    locations = sort_array(collect_set(struct("region", "locality_name")))
    is_repeated_region = expr("pos > 0 AND get(places, pos - 1).region <=> col.region")
    return (
        listings.filter(isnotnull("house_id"))
        .groupBy("run_date", "house_id")
        .agg(locations.alias("places"))
        .select("run_date", "places", posexplode("places"))
        .groupBy("run_date", "col.region", "col.locality_name")
        .agg(
            count("*").alias("for_locality"),
            count_if(~is_repeated_region).alias("for_region"),
            count_if(col("pos") == 0).alias("for_all"),
        )
    )


def wall_materials_by_decade(mart: DataFrame) -> DataFrame:
    """Compute house count, share, mean floors and total area per decade and wall material.

    Houses are deduplicated, and those without a year are excluded. Houses whose description
    names no material are grouped under null ``walls``.
    """
    houses = deduplicate_houses(mart, ["maintenance_year", "square", "description"])
    decade_total = F.sum("houses").over(Window.partitionBy("decade"))
    return (
        houses.filter(isnotnull("maintenance_year"))
        .groupBy(decade(), walls())
        .agg(
            count("*").alias("houses"),
            avg(floors()).alias("mean_floors"),
            sum_or_zero(valid_square()).alias("total_square"),
        )
        .withColumn("decade_share", col("houses") / decade_total)
    )


def service_portfolios(mart: DataFrame) -> DataFrame:
    """Compute portfolio statistics per managing company over deduplicated houses."""
    company_key = "communal_service_id"
    houses = deduplicate_houses(
        mart, ["maintenance_year", "square", "population", "region", company_key]
    )
    # Use grouping sets to aggregate by construction year and by region in a single pass.
    summaries = (
        houses.filter(is_finite(company_key))
        .groupingSets(
            [[company_key, "maintenance_year"], [company_key, "region"]],
            company_key,
            "maintenance_year",
            "region",
        )
        .agg(
            grouping("region").cast("boolean").alias("by_year"),
            count("*").alias("rows"),
            F.sum(valid_square()).alias("area"),
            F.sum(valid_population()).alias("people"),
        )
    )

    def sum_year_groups(column: str):
        return sum_or_zero(when(col("by_year"), col(column)))

    region_sort_key = when(isnotnull("region"), struct(negative("rows"), "region"))
    return summaries.groupBy(company_key).agg(
        sum_year_groups("rows").alias("houses"),
        sum_year_groups("area").alias("total_square"),
        sum_year_groups("people").alias("residents"),
        median_year(),
        count("region").alias("regions"),
        F.min(region_sort_key)["region"].alias("main_region"),
    )
