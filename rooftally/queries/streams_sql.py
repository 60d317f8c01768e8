"""DuckDB SQL equivalents of the final results of ``rooftally.queries.streams``."""

from rooftally.queries.shared_sql import (
    CLEANED,
    COLUMNS,
    ORDER_BY_ATTRIBUTES_DESC,
    MEAN_YEAR,
    USABLE_SQUARE,
)

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT run_date, {COLUMNS} FROM raw_listings"

STREAM_CURRENT_HOUSES = f"""
SELECT {COLUMNS}, run_date FROM {CLEANED} WHERE house_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY house_id ORDER BY run_date DESC, landed_at DESC, {ORDER_BY_ATTRIBUTES_DESC}) = 1
"""

STREAM_REGION_REPORTS = f"""
SELECT run_date, region, count(*) AS objects_count, {MEAN_YEAR} AS mean_year,
       first(address ORDER BY square, address NULLS FIRST) FILTER (square IS NOT NULL)
           AS house_with_min_square,
       first(address ORDER BY square DESC, address NULLS FIRST) FILTER (square IS NOT NULL)
           AS house_with_max_square
FROM {CLEANED} WHERE region IS NOT NULL GROUP BY run_date, region
"""

STREAM_ARRIVAL_QUALITY = f"""
SELECT landed_at::DATE AS landed_date, hour(landed_at)::INTEGER AS landed_hour,
       count(*) AS row_count, count(*) FILTER (landed_at::DATE > run_date) AS late_rows,
       greatest(max(landed_at::DATE - run_date), 0)::INTEGER AS max_days_late,
       count(*) - count(house_id) AS rows_without_id,
       count(*) - count(square) AS rows_without_square
FROM {CLEANED} GROUP BY 1, 2
"""

STREAM_LARGEST_HOUSES = """
WITH latest AS (
    FROM staged_listings WHERE house_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY house_id
        ORDER BY run_date DESC, if(isnan(square), NULL, square) DESC NULLS LAST,
                 address NULLS FIRST) = 1)
SELECT row_number() OVER (ORDER BY square DESC, address NULLS FIRST, house_id)::INTEGER AS rank,
       house_id, address, square
FROM latest WHERE square > 60 AND NOT isnan(square) QUALIFY rank <= 25
"""

STREAM_NEW_HOUSES = """
SELECT house_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       first(full_address ORDER BY run_date, full_address NULLS LAST) AS full_address
FROM raw_listings ANTI JOIN mart_listings USING (house_id)
WHERE house_id IS NOT NULL GROUP BY house_id
"""

STREAM_SQUARE_CHANGES = f"""
WITH areas AS (
    SELECT house_id, run_date, max(square) AS square FROM {CLEANED}
    WHERE house_id IS NOT NULL AND {USABLE_SQUARE} GROUP BY ALL)
SELECT house_id, run_date, lag(run_date) OVER by_day AS previous_run_date,
       lag(square) OVER by_day AS previous_square, square
FROM areas WINDOW by_day AS (PARTITION BY house_id ORDER BY run_date)
QUALIFY previous_square <> square
"""
