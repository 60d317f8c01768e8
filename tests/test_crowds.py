"""Test spatial operators on dense clusters against a brute-force pairwise distance matrix."""

import numpy as np
import pytest

from rooftally.operators import proximity, spatial
from rooftally.operators.components import connected_components
from tests.helpers import assert_same_rows, make_df

METRES_PER_DEGREE = 111_195

# Square patches of houses: (house count, side length in metres, eastward offset in metres).
PATCHES = ((1500, 300, 0), (400, 20, 420), (350, 0.5, 541), (500, 3000, -1500))


@pytest.fixture(scope="module")
def town():
    """Return equatorial houses spanning the antimeridian, their years and distances in metres."""
    rng = np.random.default_rng(3)
    offsets = np.concatenate(
        [rng.random((n, 2)) * side + (0, east) for n, side, east in PATCHES]
    )
    lat, lon = offsets.T / METRES_PER_DEGREE
    lon = (lon + 359.999) % 360 - 180
    years = rng.integers(1900, 2020, len(lat))
    houses = [
        {
            "house_id": n,
            "latitude": lat[n],
            "longitude": lon[n],
            "maintenance_year": years[n],
        }
        for n in range(len(lat))
    ]
    lat, lon = np.radians(lat), np.radians(lon)
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon
    distances = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
    np.fill_diagonal(distances, np.inf)
    return houses, years, distances


@pytest.fixture(autouse=True)
def smaller_cells(monkeypatch):
    monkeypatch.setattr(proximity, "CELL_SITES", 300)


def test_neighbourhood_profiles_match_brute_force(spark, town):
    houses, years, distances = town
    expected = [
        (
            (
                n,
                int(in_radius.sum()),
                float(distances[n].min()),
                float(years[in_radius].mean()),
            )
            if in_radius.any()
            else (n, 0, None, None)
        )
        for n, in_radius in enumerate(distances <= 200)
    ]
    profiles = spatial.compute_neighbourhood_profile(
        make_df(spark, "mart_listings", houses)
    )
    assert_same_rows(profiles, expected, tolerance=1e-8)


def test_built_up_area_clusters_match_brute_force(spark, town):
    houses, _, distances = town
    is_core = (distances <= 100).sum(axis=1) >= 3
    core_edges = (distances <= 100) & is_core
    noise_id = len(houses)
    labels, prev = np.where(is_core, np.arange(noise_id), noise_id), None
    while not np.array_equal(labels, prev):
        labels, prev = (
            np.minimum(labels, np.where(core_edges, labels, noise_id).min(axis=1)),
            labels,
        )
    expected = [
        (n, bool(is_core[n]), None if label == noise_id else label)
        for n, label in enumerate(labels.tolist())
    ]
    assert_same_rows(
        spatial.cluster_built_up_areas(make_df(spark, "mart_listings", houses)),
        expected,
    )


def test_connected_components_converges_on_long_chains(spark, tiny_groups):
    edges = spark.range(120).selectExpr("id AS node", "id + 2 AS other")
    assert_same_rows(
        connected_components(edges), [(node, node % 2) for node in range(122)]
    )
