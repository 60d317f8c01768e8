"""DuckDB SQL equivalents of the queries in ``rooftally.queries.reports``."""

from rooftally.queries.shared_sql import (
    CLEANED,
    DECADE,
    MEAN_YEAR,
    USABLE_SQUARE,
    houses,
)
from rooftally.schema import LISTING_COLUMNS

_ALL_NULL = " AND ".join(f"{name} IS NULL" for name in LISTING_COLUMNS)

BLANK_ROW_COUNT = f"""
SELECT run_date, count(*) FILTER ({_ALL_NULL}) AS n FROM {CLEANED} GROUP BY run_date
"""

CONSTRUCTION_YEAR_STATS = f"""
SELECT run_date, {MEAN_YEAR} AS mean_year, median(maintenance_year) AS median_year
FROM {CLEANED} GROUP BY run_date
"""

TOP_REGIONS = """
SELECT run_date, region, count(*) AS objects_count
FROM raw_listings GROUP BY run_date, region
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, region NULLS FIRST) <= 10
ORDER BY run_date, objects_count DESC, region NULLS FIRST
"""

REGION_SQUARE_EXTREMES = f"""
SELECT run_date, region,
       first(address ORDER BY square, address NULLS FIRST) AS house_with_min_square,
       first(address ORDER BY square DESC, address NULLS FIRST) AS house_with_max_square
FROM {CLEANED} WHERE region IS NOT NULL AND square IS NOT NULL
GROUP BY run_date, region ORDER BY run_date, region
"""

BUILDINGS_PER_DECADE = f"""
SELECT run_date, {DECADE} AS decade, count(*) AS count_per_decade
FROM {CLEANED} WHERE maintenance_year IS NOT NULL GROUP BY ALL ORDER BY run_date, decade
"""

DAILY_REPORT_TABLES = f"""
WITH years AS ({CONSTRUCTION_YEAR_STATS})
SELECT run_date, 'region_square_extremes' AS report, region AS item, NULL::DOUBLE AS number,
       house_with_min_square, house_with_max_square
FROM ({REGION_SQUARE_EXTREMES})
UNION ALL SELECT run_date, 'blank_row_count', 'n', n, NULL, NULL FROM ({BLANK_ROW_COUNT})
UNION ALL SELECT run_date, 'construction_year_stats', 'mean_year', mean_year, NULL, NULL FROM years
UNION ALL
SELECT run_date, 'construction_year_stats', 'median_year', median_year, NULL, NULL FROM years
UNION ALL SELECT run_date, 'top_regions', region, objects_count, NULL, NULL FROM ({TOP_REGIONS})
UNION ALL
SELECT run_date, 'buildings_per_decade', decade::VARCHAR, count_per_decade, NULL, NULL
FROM ({BUILDINGS_PER_DECADE})
"""

RANKED_ADDRESSES = """
SELECT row_number() OVER (ORDER BY square DESC, address NULLS FIRST)::INTEGER AS rank, address
FROM mart_listings WHERE square > 60 AND NOT isnan(square)
QUALIFY rank <= 25 ORDER BY rank
"""

LARGEST_ADDRESSES = f"SELECT address FROM ({RANKED_ADDRESSES}) ORDER BY rank"

LARGEST_HOUSES_PER_REGION = """
WITH houses AS (
    SELECT * FROM mart_listings WHERE region IS NOT NULL AND square > 60 AND NOT isnan(square)
    QUALIFY row_number() OVER (
        PARTITION BY region, house_id ORDER BY square DESC, address NULLS FIRST) = 1)
SELECT region,
       row_number() OVER (
           PARTITION BY region ORDER BY square DESC, address NULLS FIRST, house_id
       )::INTEGER AS rank,
       house_id, address, square
FROM houses QUALIFY rank <= 25
"""

REGION_CONSTRUCTION_PROFILE = f"""
WITH cleaned AS (
    SELECT *, median(maintenance_year) OVER (PARTITION BY run_date) AS day_median FROM {CLEANED})
SELECT run_date, region, count(*) AS objects_count, count(maintenance_year) AS dated_count,
       min(maintenance_year) AS oldest_year, max(maintenance_year) AS newest_year,
       {MEAN_YEAR} AS mean_year, median(maintenance_year) AS median_year,
       median(maintenance_year) - min(day_median) AS median_gap
FROM cleaned GROUP BY run_date, region
"""

REGION_DECADE_SHARES = f"""
SELECT *, buildings / sum(buildings) OVER (PARTITION BY run_date, region) AS share,
       sum(buildings) OVER (PARTITION BY run_date, region ORDER BY decade)
           / sum(buildings) OVER (PARTITION BY run_date, region) AS cumulative_share
FROM (
    SELECT run_date, region, {DECADE} AS decade, count(*) AS buildings
    FROM staged_listings WHERE region IS NOT NULL AND maintenance_year IS NOT NULL GROUP BY ALL)
"""

TOP_LOCALITIES_PER_REGION = """
SELECT run_date, region,
       row_number() OVER (
           PARTITION BY run_date, region ORDER BY count(*) DESC, locality_name)::INTEGER AS rank,
       locality_name, count(*) AS objects_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_date, region) AS region_share
FROM raw_listings WHERE region IS NOT NULL AND locality_name IS NOT NULL
GROUP BY run_date, region, locality_name QUALIFY rank <= 3
"""

HOUSING_STOCK_TOTALS = f"""
SELECT run_date,
       CASE grouping(region, locality_name) WHEN 0 THEN 'locality' WHEN 1 THEN 'region' ELSE 'all'
       END AS level,
       region, locality_name, count(*) AS objects_count, count(DISTINCT house_id) AS houses,
       coalesce(sum(square) FILTER ({USABLE_SQUARE}), 0) AS total_square,
       coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS residents,
       sum(square) FILTER ({USABLE_SQUARE} AND population > 0)
           / sum(population) FILTER ({USABLE_SQUARE} AND population > 0) AS square_per_resident
FROM staged_listings GROUP BY run_date, ROLLUP (region, locality_name)
"""

SERVICE_PORTFOLIOS = f"""
WITH managed AS (
    SELECT *, count(*) OVER (PARTITION BY communal_service_id, region) AS in_region
    FROM {houses()} WHERE isfinite(communal_service_id))
SELECT communal_service_id, count(*) AS houses,
       coalesce(sum(square) FILTER ({USABLE_SQUARE}), 0) AS total_square,
       coalesce(sum(population) FILTER (population > 0), 0)::BIGINT AS residents,
       median(maintenance_year) AS median_year, count(DISTINCT region) AS regions,
       first(region ORDER BY in_region DESC, region) FILTER (region IS NOT NULL) AS main_region
FROM managed GROUP BY communal_service_id
"""

WALL_MATERIALS_BY_DECADE = rf"""
WITH described AS (
    SELECT *, regexp_extract(lower(description), '(\pL*[ыио]й) дом(\PL|$)', 1) AS material,
           regexp_extract(lower(description), 'этажей: ?(\d{{1,3}})(\D|$)', 1) AS floors
    FROM {houses()} WHERE maintenance_year IS NOT NULL)
SELECT {DECADE} AS decade, nullif(material, '') AS walls, count(*) AS houses,
       avg(TRY_CAST(floors AS INTEGER)) AS mean_floors,
       coalesce(sum(square) FILTER {USABLE_SQUARE}, 0) AS total_square,
       count(*) / sum(count(*)) OVER (PARTITION BY decade) AS decade_share
FROM described GROUP BY decade, walls
"""
