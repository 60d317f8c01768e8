"""DuckDB SQL reference queries for ``rooftally.queries.cleaning``."""

from rooftally.queries.shared_sql import (
    CLEANED,
    COLUMNS,
    POPULATION,
    SERVICE_ID,
    SQUARE,
    YEAR,
)

CLEAN_LISTINGS = f"SELECT run_date, {COLUMNS} FROM {CLEANED}"

CLEAN_MAINTENANCE_YEAR = f"""
SELECT run_date, house_id, maintenance_year AS raw_value, {YEAR} AS maintenance_year
FROM raw_listings
"""

CLEAN_SQUARE = f"""
SELECT run_date, house_id, square AS raw_value, {SQUARE} AS square FROM raw_listings
"""

CLEAN_POPULATION = f"""
SELECT run_date, house_id, population AS raw_value, {POPULATION} AS population FROM raw_listings
"""

CLEAN_COMMUNAL_SERVICE_ID = f"""
SELECT run_date, house_id, communal_service_id AS raw_value, {SERVICE_ID} AS communal_service_id
FROM raw_listings
"""
