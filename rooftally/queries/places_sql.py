"""DuckDB SQL equivalents of the queries in ``rooftally.queries.places``, using pairwise comparison."""

from rooftally.queries.shared_sql import (
    DECADE,
    USABLE_SQUARE,
    VALID_POINT,
    houses,
    distance_metres,
    normal_form,
)

MAP_GRID_DENSITY = f"""
SELECT run_date, floor(latitude * 10)::INTEGER AS cell_y, floor(longitude * 10)::INTEGER AS cell_x,
       count(*) AS buildings,
       coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS residents,
       avg(maintenance_year) AS mean_year
FROM staged_listings WHERE {VALID_POINT} GROUP BY ALL
"""

MISPLACED_HOUSES = f"""
WITH entries AS (
    SELECT DISTINCT house_id, region, locality_name, latitude, longitude FROM mart_listings
    WHERE region IS NOT NULL AND locality_name IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL),
valid AS MATERIALIZED (FROM entries WHERE {VALID_POINT}),
centres AS (
    SELECT region, locality_name, list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
           list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude
    FROM valid GROUP BY region, locality_name)
SELECT v.*, 'far' AS problem, {distance_metres("v", "c")} / 1000 AS distance_km
FROM valid v JOIN centres c USING (region, locality_name) WHERE distance_km > 50
UNION ALL SELECT *, 'invalid', NULL FROM entries WHERE NOT {VALID_POINT}
"""

# The latitude range join covers the search radius: 200 metres is less than 0.002 degrees.
_PAIRS = f"""
located AS MATERIALIZED {houses(VALID_POINT)},
pairs AS (
    SELECT a.house_id, b.house_id AS other, b.maintenance_year AS year, {distance_metres("a", "b")} AS metres
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE a.house_id <> b.house_id)"""

NEIGHBOURHOOD_PROFILE = f"""
WITH {_PAIRS}
SELECT house_id, count(other) AS neighbours, min(metres) AS nearest_m,
       avg(year) AS neighbour_mean_year
FROM located LEFT JOIN (FROM pairs WHERE metres <= 200) USING (house_id) GROUP BY house_id
"""

BUILT_UP_AREAS = f"""
WITH RECURSIVE {_PAIRS},
near AS MATERIALIZED (SELECT house_id, other FROM pairs WHERE metres <= 100),
cores AS (SELECT house_id FROM near GROUP BY house_id HAVING count(*) >= 3),
links AS MATERIALIZED (FROM near WHERE house_id IN (FROM cores) AND other IN (FROM cores)),
reached AS (
    SELECT house_id, house_id AS origin FROM cores
    WHERE house_id NOT IN (SELECT house_id FROM links WHERE other < house_id)
    UNION SELECT other, origin FROM reached JOIN links USING (house_id) WHERE origin < other),
areas AS (SELECT house_id, min(origin) AS area_id FROM reached GROUP BY house_id),
beside AS (
    SELECT near.house_id, min(area_id) AS area_id FROM near JOIN areas ON areas.house_id = other
    GROUP BY ALL)
SELECT house_id, areas.area_id IS NOT NULL AS is_core,
       coalesce(areas.area_id, beside.area_id) AS area_id
FROM located LEFT JOIN areas USING (house_id) LEFT JOIN beside USING (house_id)
"""

_COMPARABLE = f"""{USABLE_SQUARE}
    AND region IS NOT NULL AND locality_name IS NOT NULL AND maintenance_year IS NOT NULL"""

COMPARABLE_HOUSES = f"""
WITH peers AS (SELECT *, {DECADE} AS decade FROM {houses(_COMPARABLE)})
SELECT a.house_id,
       row_number() OVER (
           PARTITION BY a.house_id ORDER BY abs(a.square - b.square), b.house_id)::INTEGER AS rank,
       b.house_id AS comparable_id, abs(a.square - b.square) AS square_gap
FROM peers a JOIN peers b USING (region, locality_name, decade)
WHERE a.house_id <> b.house_id QUALIFY rank <= 3
"""

SAME_BUILDING_GROUPS = f"""
WITH RECURSIVE
addresses AS (SELECT DISTINCT house_id, {normal_form("full_address")} AS normal FROM mart_listings),
sites AS (
    SELECT DISTINCT house_id, latitude, longitude, square FROM mart_listings
    WHERE {VALID_POINT} AND {USABLE_SQUARE}),
links AS MATERIALIZED (
    SELECT a.house_id, b.house_id AS other FROM addresses a JOIN addresses b USING (normal)
    WHERE normal <> ''
    UNION SELECT a.house_id, b.house_id
    FROM sites a JOIN sites b USING (latitude, longitude, square)),
reached AS (
    SELECT house_id, house_id AS origin FROM mart_listings
    UNION SELECT other, origin FROM reached JOIN links USING (house_id) WHERE origin < other)
SELECT house_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY house_id
"""
