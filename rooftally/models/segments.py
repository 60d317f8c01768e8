"""Cluster the housing stock into segments of similar age, size and occupancy.

Uses k-means, initialised from equal-frequency bands of floor area. Lloyd's algorithm never
increases the squared error, so the result is at least as good as those bands, and no random seed is
needed. Most iterations run on a coarse histogram of the houses; the last few run on the full
dataset and cost one aggregation each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rooftally.functions.measures import is_finite_positive
from rooftally.operators.dedup import deduplicate_houses
from rooftally.runtime import materialize_with_metric
from rooftally.sources.filesystem import Folder

VALUE_COLUMNS = ("maintenance_year", "square", "population")
FEATURES = {
    "age": "double(maintenance_year)",
    "size": "ln(square)",
    "people": "ln(population)",
}

# Clustering has converged once at most this fraction of houses would be reassigned.
TOLERANCE = 0.02

# Histogram bins are a quarter of a standard deviation wide, 16 on each side of a feature's mean.
BINS_PER_DEVIATION = 4
MAX_BIN_INDEX = 16
MAX_COARSE_ITERATIONS = 100

SEGMENTS_TABLE = "segments"

Centroid = tuple[float, ...]


def building_segments(
    mart: DataFrame, folder: Folder, n_segments: int = 6
) -> DataFrame:
    """Assign each house a ``segment`` and write the segment sizes and centroids to ``folder``.

    Segments are numbered from 1 in ascending order of area. There are fewer than ``n_segments``
    only if the data has fewer distinct combinations of year, area and population.
    """
    valid_listings = mart.filter(
        isnotnull("maintenance_year")
        & is_finite_positive("square")
        & (col("population") > 0)
    )
    houses = _standardize_and_band(
        deduplicate_houses(valid_listings, VALUE_COLUMNS), n_segments
    )
    centroids, clusters = _refine_centroids(
        houses, _fit_coarse_centroids(houses), n_segments
    )

    indices_by_area = [
        cluster.centre
        for cluster in sorted(clusters, key=lambda cluster: cluster.mean.size)
    ]
    segment = array_position(
        lit(indices_by_area).cast("array<int>"), _nearest_centroid_index(centroids)
    ).cast("int")
    segmented = houses.withColumn("segment", segment)
    segmented.groupBy("segment").agg(
        count("*").alias("houses"),
        struct(*(avg(name).alias(name) for name in FEATURES)).alias("centre"),
        avg("maintenance_year").alias("mean_year"),
        exp(avg(log("square"))).alias("typical_square"),
        exp(avg(log("population"))).alias("typical_population"),
    ).write.parquet((folder / SEGMENTS_TABLE).path)
    return segmented.select("house_id", *VALUE_COLUMNS, "segment")


def _standardize_and_band(houses: DataFrame, n_bands: int) -> DataFrame:
    """Add standardised features and an equal-frequency ``band``, ranking by area and then id."""
    moments = struct(
        *(
            expr(f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation)").alias(
                name
            )
            for name in FEATURES
        )
    )
    sorted_houses, feature_stats = materialize_with_metric(
        houses.orderBy("square", "house_id").withColumns(
            {
                "part": spark_partition_id(),
                "serial": monotonically_increasing_id(),
                **{name: expr(feature) for name, feature in FEATURES.items()},
            }
        ),
        moments,
    )
    # Generated ids are consecutive within a sorted partition, so a per-partition offset converts
    # them to global ranks.
    partitions = sorted(
        sorted_houses.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    *start_ranks, total_rows = accumulate(
        (size for _, _, size in partitions), initial=0
    )
    offsets = {
        partition: start_rank - first_id
        for (partition, first_id, _), start_rank in zip(partitions, start_ranks)
    }
    offset_array = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )
    rank = col("serial") + get(offset_array, "part")
    standardized = {
        name: (
            (col(name) - stats.mean) / stats.deviation if stats.deviation else lit(0.0)
        )
        for name, stats in zip(FEATURES, feature_stats)
    }
    return sorted_houses.withColumns(
        {"band": floor(rank * n_bands / max(total_rows, 1)), **standardized}
    )


def _fit_coarse_centroids(points: DataFrame) -> list[Centroid]:
    """Fit centroids with weighted k-means on histogram bins, starting from the band means.

    A bin never spans two bands, so the result is at least as good as the bands themselves.
    """
    bins = (
        greatest(lit(-MAX_BIN_INDEX), least(lit(MAX_BIN_INDEX), bin_index))
        for bin_index in (floor(col(name) * BINS_PER_DEVIATION) for name in FEATURES)
    )
    # Collects at most about 40,000 rows to the driver, regardless of the number of houses.
    histogram = (
        points.groupBy("band", *bins)
        .agg(count("*").alias("houses"), *(avg(name).alias(name) for name in FEATURES))
        .toArrow()
    )
    if not histogram.num_rows:
        return []
    means = np.column_stack([histogram[name] for name in FEATURES])
    weights, labels = histogram["houses"].to_numpy(), histogram["band"].to_numpy()
    for _ in range(MAX_COARSE_ITERATIONS):
        masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [np.average(means[mask], 0, weights[mask]) for mask in masks]
        )
        prev_labels, labels = labels, ((means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (labels == prev_labels).all():
            break
    return list(map(tuple, centroids.tolist()))


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], n_segments: int
) -> tuple[list[Centroid], list[Row]]:
    """Run Lloyd's algorithm to convergence and return the centroids and cluster summaries."""
    prev_centroids, prev_clusters = None, None
    while centroids:
        clusters = _summarize_clusters(
            points,
            _nearest_centroid_index(centroids),
            _nearest_centroid_index(prev_centroids or centroids),
        )
        n_reassigned = sum(c.moved for c in clusters)
        n_houses = sum(c.houses for c in clusters)
        if prev_centroids and n_reassigned <= TOLERANCE * n_houses:
            return prev_centroids, prev_clusters
        prev_centroids = centroids
        prev_clusters = clusters
        centroids = [tuple(cluster.mean) for cluster in clusters]
        if len(clusters) < n_segments and (
            replacement := _find_replacement_centroid(points, prev_centroids, clusters)
        ):
            centroids.append(replacement)
            prev_centroids = None
    return [], []


def _summarize_clusters(
    points: DataFrame, assignment: Column, prev_assignment: Column
) -> list[Row]:
    clusters = (
        points.select(
            *FEATURES, assignment.alias("centre"), prev_assignment.alias("earlier")
        )
        .groupBy("centre")
        .agg(
            count("*").alias("houses"),
            count_if(col("centre") != col("earlier")).alias("moved"),
            struct(*(avg(name).alias(name) for name in FEATURES)).alias("mean"),
        )
    )
    return sorted(clusters.collect())


def _find_replacement_centroid(
    points: DataFrame, centroids: Sequence[Centroid], clusters: list[Row]
) -> Centroid | None:
    """Pick an extreme point of the widest cluster to reseed an empty cluster.

    Returns None if no cluster contains two distinct points.
    """
    point = struct(*FEATURES)
    spans = (
        points.groupBy(_nearest_centroid_index(centroids))
        .agg(F.min(point), F.max(point))
        .collect()
    )
    widest_index, *endpoints = max(sorted(spans), key=lambda span: math.dist(*span[1:]))
    if endpoints[0] == endpoints[1]:
        return None
    mean = next(cluster.mean for cluster in clusters if cluster.centre == widest_index)
    return tuple(max(endpoints, key=lambda endpoint: math.dist(endpoint, mean)))


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    """Return the index of the centroid nearest to a row's features. Ties use the lowest index."""

    def squared_distance_sql(centroid: Centroid) -> str:
        deltas = (f"({name} - {value!r}D)" for name, value in zip(FEATURES, centroid))
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = expr(
        f"array({', '.join(map(squared_distance_sql, centroids)) or '0D'})"
    )
    return array_position(distances, array_min(distances)).cast("int") - 1
