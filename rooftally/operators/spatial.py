"""Geospatial analysis of houses. Coordinates are valid if they are in range and not (0, 0)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    try_divide,
    when,
)

from rooftally.functions.geo import haversine_distance_m, is_valid_point
from rooftally.functions.measures import sum_or_zero, valid_population
from rooftally.operators import proximity
from rooftally.operators.components import connected_components
from rooftally.operators.dedup import deduplicate_houses
from rooftally.operators.proximity import (
    AXES,
    RADIUS_SQUARED,
    Grid,
    both_cells_small,
    grid_cell,
)
from rooftally.operators.quantiles import with_quantiles
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize, union_all

# Additive measures that can be summed over the houses of a site, cell or neighbourhood.
AGGREGATE_COLUMNS = ("houses", "dated", "years")

_NEIGHBOUR_STATS_SCHEMA = (
    "x long, y long, z long, houses long, dated long, years long, shared boolean,"
    " gap double, near_latitude double, near_longitude double"
)
_NEIGHBOUR_EDGES_SCHEMA = "node long, solid boolean, other long, houses long"


def compute_grid_density(listings: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Aggregate buildings, residents and mean construction year per day and non-empty grid cell."""

    def to_index(column: str):
        return floor(col(column) * cells_per_degree).cast("int")

    return (
        listings.filter(is_valid_point())
        .groupBy(
            "run_date",
            to_index("latitude").alias("cell_y"),
            to_index("longitude").alias("cell_x"),
        )
        .agg(
            count("*").alias("buildings"),
            sum_or_zero(valid_population()).alias("residents"),
            avg("maintenance_year").alias("mean_year"),
        )
    )


def find_misplaced_houses(mart: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Find records whose coordinates are ``invalid`` or ``far`` from the centre of their locality.

    The centre is the median latitude and median longitude of the locality's valid records,
    which makes it robust to outliers.
    """
    locality_keys = ["region", "locality_name"]
    columns = ["house_id", *locality_keys, "latitude", "longitude"]
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    locations = materialize(mart.filter(all_not_null).select(*columns).distinct())
    medians = {
        "centre_latitude": ("latitude", 0.5),
        "centre_longitude": ("longitude", 0.5),
    }
    distance_km = haversine_distance_m("latitude", "longitude", *medians) / 1000
    outliers = (
        with_quantiles(
            locations.filter(is_valid_point()),
            locality_keys,
            medians,
            interpolate=False,
        )
        .select(*columns, lit("far").alias("problem"), distance_km.alias("distance_km"))
        .filter(col("distance_km") > max_km)
    )
    invalid = locations.filter(~is_valid_point()).withColumn("problem", lit("invalid"))
    return union_all([outliers, invalid])


def compute_neighbourhood_profile(
    mart: DataFrame, radius_m: float = 200.0
) -> DataFrame:
    """Compute the count, nearest distance and mean year of each house's neighbours in the radius.

    Houses at the same point are grouped into one site. In dense areas, cells entirely within the
    radius contribute pre-aggregated totals, so only boundary cells are compared site by site.
    """
    valid_houses = deduplicate_houses(
        mart.filter(is_valid_point()), ["latitude", "longitude", "maintenance_year"]
    )
    houses = materialize(proximity.with_lattice_coordinates(valid_houses, radius_m))
    sites = materialize(
        houses.groupBy(*AXES).agg(
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
            count("*").alias("houses"),
            count("maintenance_year").alias("dated"),
            sum_or_zero("maintenance_year").alias("years"),
        )
    )
    house_year = col("maintenance_year")
    nearest_m = haversine_distance_m(
        "latitude", "longitude", "near_latitude", "near_longitude"
    )
    return lookup(houses, _compute_neighbour_stats(sites), AXES).select(
        "house_id",
        (col("houses") - 1).alias("neighbours"),
        when(col("shared"), 0.0)
        .when(col("gap") <= RADIUS_SQUARED, nearest_m)
        .alias("nearest_m"),
        try_divide(
            col("years") - coalesce(house_year, lit(0)),
            col("dated") - house_year.isNotNull().cast("int"),
        ).alias("neighbour_mean_year"),
    )


def _compute_neighbour_stats(sites: DataFrame) -> DataFrame:
    """Compute each site's totals within the radius (itself included) and nearest compared site."""
    sum_exprs = [F.sum(name).alias(name) for name in AGGREGATE_COLUMNS]
    # Using a cell's totals excludes its sites from the nearest-neighbour search. This is safe when
    # every site in the ``here`` cell has a closer neighbour within its own cell.
    can_use_totals = (
        proximity.all_within_radius()
        & (col("here.site_count") > 1)
        & (proximity.min_squared_distance() >= proximity.max_squared_diameter())
    )
    partial_stats = []
    grid = Grid.over(sites, sum_exprs)
    has_dense_cells = grid.crowded
    while grid is not None:
        pairs = grid.pairs
        if has_dense_cells:
            cell_totals = pairs.filter(can_use_totals).select(
                "here.cell", *(f"there.{c}" for c in AGGREGATE_COLUMNS)
            )
            site_cells = grid.sites.select(*AXES, grid_cell(grid.bits).alias("cell"))
            partial_stats.append(
                grid.lookup(site_cells, cell_totals.groupBy("cell").agg(*sum_exprs))
            )
            pairs = pairs.filter(~can_use_totals)
        partial_stats.append(
            grid.compare(
                pairs.filter(both_cells_small()),
                _aggregate_nearby_sites,
                _NEIGHBOUR_STATS_SCHEMA,
            )
        )
        grid = grid.refine(pairs.filter(~both_cells_small()))
    return (
        union_all(partial_stats)
        .groupBy(*AXES)
        .agg(
            *sum_exprs,
            bool_or("shared").alias("shared"),
            F.min("gap").alias("gap"),
            min_by("near_latitude", "gap").alias("near_latitude"),
            min_by("near_longitude", "gap").alias("near_longitude"),
        )
    )


def _aggregate_nearby_sites(
    here: np.ndarray, there: np.ndarray, sq_distances: np.ndarray
) -> dict[str, np.ndarray]:
    """For each ``here`` site, total the ``there`` sites within the radius and find the nearest."""
    within_radius = (sq_distances <= RADIUS_SQUARED).astype(float)
    sums = (
        np.array([there[name] for name in AGGREGATE_COLUMNS], float) @ within_radius.T
    )
    sq_distances[sq_distances == 0] = np.inf
    nearest_idx = sq_distances.argmin(axis=1)
    return {
        **{axis: here[axis] for axis in AXES},
        **dict(zip(AGGREGATE_COLUMNS, sums.astype(np.int64))),
        "shared": here["houses"] > 1,
        "gap": sq_distances[np.arange(len(here)), nearest_idx],
        "near_latitude": there["latitude"][nearest_idx],
        "near_longitude": there["longitude"][nearest_idx],
    }


def cluster_built_up_areas(
    mart: DataFrame, radius_m: float = 100.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster houses into contiguous built-up areas using exact DBSCAN.

    A house ``is_core`` if at least ``min_neighbours`` others are within the radius. Connected core
    houses form a cluster whose ``area_id`` is their minimum ``house_id``. A non-core house takes
    the lowest ``area_id`` among its core neighbours, if any.

    All houses in a cube whose diagonal equals the radius are neighbours. If there are enough, they
    are all core and are merged into one ``solid`` node, keeping the graph sparse in dense cities.
    """
    valid_houses = deduplicate_houses(
        mart.filter(is_valid_point()), ["latitude", "longitude"]
    )
    points = materialize(
        proximity.with_lattice_coordinates(valid_houses, radius_m).select(
            "house_id", *AXES
        )
    )
    points = points.withColumn("cube", grid_cell(proximity.CLIQUE_BITS))
    core_cubes = (
        points.groupBy("cube")
        .agg(F.min("house_id").alias("solid_id"), count("*").alias("size"))
        .filter(col("size") > min_neighbours)
    )
    houses = materialize(
        lookup(points, core_cubes, ["cube"], "left").select(
            "house_id",
            *AXES,
            coalesce("solid_id", "house_id").alias("node"),
            isnotnull("solid_id").alias("solid"),
        )
    )
    sites = materialize(
        houses.groupBy("node", "solid", *AXES).agg(count("*").alias("houses"))
    )

    # Node degree is bounded by the geometry, so the joins below have no skewed keys.
    edges = _build_neighbour_edges(sites)
    core_nodes = (
        edges.groupBy("node")
        .agg((bool_or("solid") | (F.sum("houses") > min_neighbours)).alias("is_core"))
        .filter("is_core")
    )
    edges_to_core = materialize(
        edges.select("node", "other")
        .join(core_nodes.selectExpr("node AS other"), "other", "left_semi")
        .join(core_nodes, "node", "left")
    )
    clusters = connected_components(edges_to_core.filter("is_core")).withColumnRenamed(
        "node", "other"
    )
    membership = (
        edges_to_core.join(clusters, "other", "left")
        .groupBy("node", "is_core")
        .agg(F.min(coalesce("component", "other")).alias("area_id"))
    )
    return lookup(
        houses.select("house_id", "node"), membership, ["node"], "left"
    ).select("house_id", isnotnull("is_core").alias("is_core"), "area_id")


def _build_neighbour_edges(sites: DataFrame) -> DataFrame:
    """Build (``node``, ``other``) edges between nodes within the radius, including self-loops.

    For a node that is not ``solid``, ``houses`` sums to the number of houses within the radius. One
    edge is enough to connect two solid nodes, so their remaining cell pairs are pruned.
    """
    is_single_solid_node = bool_and("solid") & (F.min("node") == F.max("node"))
    grid = Grid.over(
        sites, [when(is_single_solid_node, F.min("node")).alias("solid_node")]
    )
    both_solid = isnotnull("here.solid_node") & isnotnull("there.solid_node")
    matches_edge = expr("here.solid_node = node AND there.solid_node = other")
    edge_dfs = []
    has_dense_cells = grid.crowded
    while grid is not None:
        pairs = grid.pairs
        if has_dense_cells:
            solid_edges = materialize(
                pairs.filter(both_solid & proximity.all_within_radius())
                .selectExpr(
                    "here.solid_node AS node",
                    "true AS solid",
                    "there.solid_node AS other",
                )
                .distinct()
            )
            edge_dfs.append(solid_edges)
            unmatched_pairs = pairs.filter(both_solid).join(
                solid_edges, matches_edge, "left_anti"
            )
            pairs = pairs.filter(~both_solid).unionByName(unmatched_pairs)
        edge_dfs.append(
            grid.compare(
                pairs.filter(both_cells_small()),
                _find_nearby_node_pairs,
                _NEIGHBOUR_EDGES_SCHEMA,
            )
        )
        grid = grid.refine(pairs.filter(~both_cells_small()))
    return materialize(union_all(edge_dfs))


def _find_nearby_node_pairs(
    here: np.ndarray, there: np.ndarray, sq_distances: np.ndarray
) -> dict[str, np.ndarray]:
    """Return one edge per pair of ``here`` and ``there`` nodes with any sites within the radius."""
    src_starts = _find_run_starts(here["node"])
    dst_starts = _find_run_starts(there["node"])
    houses_per_site = np.add.reduceat(
        (sq_distances <= RADIUS_SQUARED) * there["houses"], dst_starts, axis=1
    )
    house_counts = np.maximum.reduceat(houses_per_site, src_starts, axis=0)
    src_idx, dst_idx = house_counts.nonzero()
    return {
        "node": here["node"][src_starts[src_idx]],
        "solid": here["solid"][src_starts[src_idx]],
        "other": there["node"][dst_starts[dst_idx]],
        "houses": house_counts[src_idx, dst_idx],
    }


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]]).nonzero()[0]
