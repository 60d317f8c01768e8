"""Small test cases with hand-calculated results, covering ties, null groups, gaps and boundaries."""

import math

import pytest

from rooftally.queries import places, quality, reports
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    INF,
    NAN,
    assert_same_rows,
    write_tables,
)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_housing_stock_totals(run):
    staged = rows(
        "region locality_name house_id square population",
        *[("Юг", "Село", 1, 100.0, 4)] * 2,
        ("Юг", None, 1, 50.0, 0),
        ("Юг", None, None, INF, 2),
        (None, None, 2, -5.0, None),
    )
    assert_same_rows(
        run(reports.housing_stock_totals, staged_listings=staged),
        [
            (DAY_1, "locality", "Юг", "Село", 2, 1, 200.0, 8, 25.0),
            (DAY_1, "locality", "Юг", None, 2, 1, 50.0, 2, None),
            (DAY_1, "locality", None, None, 1, 1, 0.0, 0, None),
            (DAY_1, "region", "Юг", None, 4, 1, 250.0, 10, 25.0),
            (DAY_1, "region", None, None, 1, 1, 0.0, 0, None),
            (DAY_1, "all", None, None, 5, 2, 250.0, 10, 25.0),
        ],
    )


def test_service_portfolios(run):
    mart = rows(
        "house_id maintenance_year square population region communal_service_id",
        (1, 1950, 999.0, 99, "Юг", 8.0),
        *[(1, 1960, 100.0, 4, "Юг", 7.0)] * 2,
        (2, 1965, NAN, 0, "Север", 7.0),
        (3, None, 20.0, 1, None, 7.0),
        (4, None, None, None, None, 9.0),
        # Deduplication keeps the max row, which has no valid service ID, so house 5 is excluded.
        (5, 1990, 10.0, 1, "Юг", 7.0),
        (5, 1991, 10.0, 1, "Юг", NAN),
    )
    assert_same_rows(
        run(reports.service_portfolios, mart_listings=mart),
        [(7.0, 3, 120.0, 5, 1962.5, 2, "Север"), (9.0, 1, 0.0, 0, None, 0, None)],
    )


def test_wall_materials_by_decade(run):
    mart = rows(
        "house_id maintenance_year square description",
        *[(1, 1960, 100.0, "Панельный дом, этажей: 5")] * 2,
        (2, 1969, -1.0, "ПАНЕЛЬНЫЙ дом, этажей: 10"),
        (3, 1965, 30.0, "Кирпичный дом"),
        (4, 1961, 7.0, None),
        (5, 1970, 40.0, "Панельный дом, этажей: 9"),
        (6, None, 40.0, "Панельный дом"),
    )
    assert_same_rows(
        run(reports.wall_materials_by_decade, mart_listings=mart),
        [
            (1960, "панельный", 2, 7.5, 100.0, 0.5),
            (1960, "кирпичный", 1, None, 30.0, 0.25),
            (1960, None, 1, None, 7.0, 0.25),
            (1970, "панельный", 1, 9.0, 40.0, 1.0),
        ],
    )


def test_staged_mart_reconciliation(run):
    mart = rows(
        "house_id latitude square region",
        *[(1, 0.0, NAN, None)] * 2,
        (2, 1.0, 1.0, "a"),
        (3, 1.0, 1.0, "a"),
    )
    staged = rows(
        "run_date house_id latitude square region population",
        *[(DAY_1, 1, -0.0, NAN, None, None)] * 2,
        (DAY_1, 1, 0.0, NAN, "", None),
        (DAY_1, 2, 1.0, 1.0, "a", 65536),
        (DAY_1, 4294967295, None, None, None, 65535),
        (DAY_3, None, None, None, None, None),
        (DAY_3, 4294967296, None, None, None, None),
    )
    assert_same_rows(
        run(
            quality.staged_mart_reconciliation,
            staged_listings=staged,
            mart_listings=mart,
        ),
        [(DAY_1, 1, 2, 1, 1, 1), (DAY_3, 2, 0, 0, 0, 3)],
    )


def test_decade_distribution_drift(run):
    staged = rows(
        "run_date region maintenance_year",
        *[(DAY_1, "Юг", 1969)] * 3,
        (DAY_1, "Юг", 1970),
        (DAY_1, "Север", 1970),
        (DAY_3, "Юг", 1979),
        (DAY_3, "Юг", 1980),
        (DAY_3, "Север", None),
        (DAY_3, None, 1970),
        *[(DAY_4, "Юг", 1970), (DAY_4, "Юг", 1989)] * 2,
        (DAY_4, "Север", 1970),
        (DAY_4, None, 1970),
    )
    assert_same_rows(
        run(quality.decade_distribution_drift, staged_listings=staged),
        [(DAY_3, "Юг", DAY_1, 4, 2, 0.75), (DAY_4, "Юг", DAY_3, 2, 4, 0.0)],
    )


def test_region_volume_gate(run):
    before = ["Юг"] * 4 + [None] * 3 + ["Север"]
    after = ["Юг", "Юг", None, "юг"]
    raw = rows(
        "run_date region", *((DAY_2, r) for r in before), *((DAY_4, r) for r in after)
    )
    assert_same_rows(
        run(quality.region_volume_gate, raw_listings=raw),
        [
            (DAY_4, "Юг", DAY_2, 4, 2, 0.5, False),
            (DAY_4, None, DAY_2, 3, 1, 1 / 3, True),
            (DAY_4, "Север", DAY_2, 1, 0, 0.0, True),
            (DAY_4, "юг", DAY_2, 0, 1, None, False),
        ],
    )


def test_square_outliers(run):
    # On a log2 scale the quartiles are 5 and 7, so the IQR fences are 2 and 10.
    areas = [2.0, 5.0, 32.0, 64.0, 64.0, 64.0, 128.0, 2048.0, 2048.0, NAN, INF, 0.0]
    staged = rows(
        "region square",
        *(("Юг", area) for area in areas),
        *[("Север", 0.1)] * 3,
        *((None, area) for area in areas),
    )
    assert_same_rows(
        run(quality.square_outliers, staged_listings=staged),
        [(DAY_1, "Юг", None, None, 2.0, "low", 4.0)]
        + [(DAY_1, "Юг", None, None, 2048.0, "high", 1024.0)] * 2,
    )


def test_typical_area_per_resident(run):
    # A single outlier among n values has z-score (n - 1) / sqrt(n), exceeding 3 only for n >= 11.
    staged = rows(
        "region square population",
        *[("Юг", 40.0, 2)] * 10,
        ("Юг", 21.0, 1),
        ("Юг", 1e9, 1),
        *[("Север", 1.0, 1)] * 9,
        ("Север", 1024.0, 1),
        ("Север", 50.0, 0),
        (None, 50.0, 1),
    )
    assert_same_rows(
        run(quality.typical_area_per_resident, staged_listings=staged),
        [
            (DAY_1, "Юг", 12, 10, 2, 20.0, 20.0, 20.0),
            (DAY_1, "Север", 10, 10, 0, 2.0, 1.0, 1024.0),
        ],
    )


def test_misplaced_houses(run):
    # The lower median latitude is 50, and 50 km corresponds to 0.4497 degrees.
    latitudes = [49.551, 50.0, 50.45, 51.0, 51.0, 90.001, None]
    mart = rows(
        "house_id region locality_name latitude longitude",
        *((1, "Юг", "Село", latitude, 30.0) for latitude in latitudes),
        (2, "Юг", "Село", 0.0, 0.0),
        (3, "Север", "Село", -90.0, 180.0),
        (4, None, "Село", 0.0, 0.0),
    )
    km_per_degree = 6371 * math.pi / 180
    assert_same_rows(
        run(places.misplaced_houses, mart_listings=mart),
        [
            (1, "Юг", "Село", 50.45, 30.0, "far", 0.45 * km_per_degree),
            (1, "Юг", "Село", 51.0, 30.0, "far", km_per_degree),
            (1, "Юг", "Село", 90.001, 30.0, "invalid", None),
            (2, "Юг", "Село", 0.0, 0.0, "invalid", None),
        ],
    )
