"""Find the houses closest in floor area to each house within its locality and decade.

To avoid a full self-join, houses with the same area are collapsed into an *area group*. Only the
lowest ids in a group can be selected, and each group only needs to check a few adjacent groups.
"""

from sys import float_info

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from rooftally.functions.measures import decade, is_finite_positive
from rooftally.operators.dedup import deduplicate_houses
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize, materialize_with_metric

PEER_KEYS = ["region", "locality_name", "decade"]
AREA_GROUP_KEYS = [*PEER_KEYS, "square"]

# Sort area groups in buckets spanning about 0.4% of area to spread a large city across partitions.
BUCKETS_PER_LOG_UNIT = 256


def comparable_houses(mart: DataFrame, count: int = 3) -> DataFrame:
    """Return each house's ``count`` nearest peers: ``rank``, ``comparable_id`` and ``square_gap``.

    Ties are broken by the lower id.
    """
    valid_listings = mart.dropna(
        subset=["region", "locality_name", "maintenance_year"]
    ).filter(is_finite_positive("square"))
    houses = materialize(
        deduplicate_houses(
            valid_listings, ["maintenance_year", "square", "region", "locality_name"]
        ).select("house_id", "region", "locality_name", decade(), "square")
    )
    # Each shortlist has one extra entry because it may include the house itself.
    shortlists = _build_shortlists(_group_by_area(houses, count + 1), count)
    other_houses = F.filter("shortlist", lambda entry: entry["id"] != col("house_id"))
    return (
        lookup(houses, shortlists, AREA_GROUP_KEYS)
        .select("house_id", posexplode(F.slice(other_houses, 1, count)))
        .selectExpr(
            "house_id",
            "pos + 1 AS rank",
            "col.id AS comparable_id",
            "col.gap AS square_gap",
        )
    )


def _group_by_area(houses: DataFrame, max_ids: int) -> DataFrame:
    """Return one row per area group with its ``max_ids`` lowest house ids."""
    id_window = Window.partitionBy(*AREA_GROUP_KEYS).orderBy("house_id")
    return (
        houses.withColumn("place", row_number().over(id_window))
        .filter(col("place") <= max_ids)
        .groupBy(*AREA_GROUP_KEYS)
        .agg(sort_array(collect_list("house_id")).alias("ids"))
    )


def _build_shortlists(area_groups: DataFrame, count: int) -> DataFrame:
    """Return the ``count + 1`` nearest houses for each area group, including its own houses."""
    shortlist_size = count + 1
    bucket_window = Window.partitionBy(
        *PEER_KEYS, floor(log("square") * BUCKETS_PER_LOG_UNIT)
    )

    def collect_neighbours(window: Window) -> Column:
        frame = window.orderBy("square").rowsBetween(-shortlist_size, shortlist_size)
        return collect_list(struct("square", "ids")).over(frame)

    # Groups near a bucket boundary miss some neighbours. Those neighbours are also near a boundary,
    # so a second window over only the boundary groups finds them.
    with_neighbours = area_groups.withColumn(
        "nearby", collect_neighbours(bucket_window)
    )
    is_near_boundary = size("nearby") <= 2 * shortlist_size
    boundary_groups = with_neighbours.filter(is_near_boundary).withColumn(
        "nearby",
        array_union("nearby", collect_neighbours(Window.partitionBy(*PEER_KEYS))),
    )
    candidates = expr(
        "flatten(transform(nearby, step ->"
        " transform(step.ids, id -> named_struct('gap', abs(step.square - square), 'id', id))))"
    )
    # When areas differ greatly in magnitude, floating-point rounding can give different groups the
    # same gap. Groups outside the window frame may then tie as well.
    gaps = expr("transform(nearby, step -> step.square - square)")
    shortlists, ambiguous_count = materialize_with_metric(
        with_neighbours.filter(~is_near_boundary)
        .unionByName(boundary_groups)
        .select(
            *AREA_GROUP_KEYS,
            "ids",
            F.slice(sort_array(candidates), 1, shortlist_size).alias("shortlist"),
            (size(array_distinct(gaps)) < size("nearby")).alias("blurred"),
        ),
        count_if("blurred"),
    )
    unambiguous = shortlists.filter("NOT blurred").select(*AREA_GROUP_KEYS, "shortlist")
    return (
        unambiguous.unionByName(
            _resolve_ambiguous_shortlists(shortlists, shortlist_size)
        )
        if ambiguous_count
        else unambiguous
    )


def _resolve_ambiguous_shortlists(
    area_groups: DataFrame, shortlist_size: int
) -> DataFrame:
    """Rebuild the rare ambiguous shortlists from all area groups within their maximum gap.

    The join is limited to the log2 area buckets covered by that gap, with a margin for rounding.
    """

    def log2_bucket(square: Column) -> Column:
        clamped = least(greatest(square, lit(float_info.min)), lit(float_info.max))
        return floor(log2(clamped))

    square = col("square")
    max_gap = element_at("shortlist", -1)["gap"]
    buckets = sequence(
        log2_bucket(square - 2 * max_gap), log2_bucket(square + 2 * max_gap)
    )
    probes = area_groups.filter("blurred").select(
        *AREA_GROUP_KEYS, max_gap.alias("widest"), explode(buckets).alias("octave")
    )
    candidates = area_groups.select(
        *PEER_KEYS, square.alias("offered"), "ids", log2_bucket(square).alias("octave")
    )
    gap_window = Window.partitionBy(*AREA_GROUP_KEYS).orderBy("gap", "id")
    return (
        probes.join(candidates, [*PEER_KEYS, "octave"])
        .withColumn("gap", F.abs(col("offered") - col("square")))
        .filter("gap <= widest")
        .withColumn("id", explode("ids"))
        .withColumn("place", row_number().over(gap_window))
        .filter(col("place") <= shortlist_size)
        .groupBy(*AREA_GROUP_KEYS)
        .agg(sort_array(collect_list(struct("gap", "id"))).alias("shortlist"))
    )
