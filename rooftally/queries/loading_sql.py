"""DuckDB SQL equivalents of the queries in ``rooftally.queries.loading``."""

from rooftally.queries.shared_sql import (
    CLEANED,
    COLUMNS,
    MEETS_MART_CONSTRAINTS,
    ORDER_BY_ATTRIBUTES_DESC,
    CSV_ROUNDTRIP_COLUMNS,
    houses,
    normal_form,
    rows_equal,
)

_AS_STAGED = f"(SELECT * REPLACE ({CSV_ROUNDTRIP_COLUMNS}) FROM staged_listings)"

STAGED_CSV_ROUNDTRIP = f"SELECT run_date, {COLUMNS} FROM {_AS_STAGED}"

LOAD_STAGED_TO_MART = f"""
SELECT {COLUMNS} FROM mart_listings UNION ALL SELECT {COLUMNS} FROM {_AS_STAGED} WHERE {MEETS_MART_CONSTRAINTS}
"""

MART_CONFORM = f"""
SELECT run_date, {COLUMNS},
       nullif(concat_ws(',',
           CASE WHEN house_id IS NULL THEN 'house_id_null' END,
           CASE WHEN house_id NOT BETWEEN 0 AND 4294967295 THEN 'house_id_range' END,
           CASE WHEN maintenance_year NOT BETWEEN 0 AND 65535 THEN 'maintenance_year_range' END,
           CASE WHEN population NOT BETWEEN 0 AND 65535 THEN 'population_range' END
       ), '') AS violations
FROM staged_listings
"""

MART_ROUNDTRIP = f"SELECT {COLUMNS} FROM staged_listings WHERE {MEETS_MART_CONSTRAINTS}"

_FINITE_ONLY = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in ("latitude", "longitude", "square", "communal_service_id")
)

MART_DATABASE_ROUNDTRIP = f"""
WITH fitting AS (SELECT * REPLACE ({_FINITE_ONLY}) FROM staged_listings WHERE {MEETS_MART_CONSTRAINTS})
SELECT {COLUMNS} FROM fitting
UNION ALL SELECT {COLUMNS} FROM fitting WHERE run_date = (SELECT max(run_date) FROM staged_listings)
"""

MART_DATABASE_RANKING = f"""
WITH loaded AS (
    SELECT NULL::DATE AS loaded_on, address, square FROM mart_listings
    UNION ALL SELECT run_date, address, square FROM staged_listings WHERE {MEETS_MART_CONSTRAINTS}
)
SELECT run_date,
       CAST(row_number() OVER (PARTITION BY run_date ORDER BY square DESC, address NULLS FIRST)
            AS INTEGER) AS rank,
       address, square
FROM (SELECT DISTINCT run_date FROM staged_listings)
JOIN loaded ON coalesce(loaded_on <= run_date, true)
WHERE square > 60 AND isfinite(square) QUALIFY rank <= 25
"""

RECOVER_MISSING_HOUSE_IDS = f"""
SELECT run_date, full_address, candidates, CASE WHEN candidates = 1 THEN id END AS recovered_id
FROM (FROM staged_listings WHERE house_id IS NULL) s, LATERAL (
    SELECT count(DISTINCT m.house_id) AS candidates, min(m.house_id) AS id FROM mart_listings m
    WHERE {normal_form("m.full_address")} = nullif({normal_form("s.full_address")}, '')
      AND NOT EXISTS (FROM staged_listings WHERE house_id = m.house_id AND run_date = s.run_date)
)
"""

MART_APPEND_UNSEEN_ROWS = f"""
SELECT {COLUMNS}, min(run_date) AS first_run_date FROM staged_listings s
WHERE {MEETS_MART_CONSTRAINTS} AND NOT EXISTS (FROM mart_listings m WHERE {rows_equal("m", "s")}) GROUP BY ALL
"""

MART_UPSERT_HOUSES = f"""
WITH final AS (
    FROM (FROM mart_listings UNION ALL BY NAME FROM staged_listings WHERE {MEETS_MART_CONSTRAINTS})
    QUALIFY row_number() OVER (
        PARTITION BY house_id ORDER BY run_date DESC NULLS LAST, {ORDER_BY_ATTRIBUTES_DESC}) = 1)
SELECT f.* RENAME (run_date AS last_run_date),
       CASE WHEN m.house_id IS NULL THEN 'inserted' WHEN {rows_equal("f", "m")} THEN 'unchanged'
            ELSE 'updated' END AS status
FROM final f LEFT JOIN {houses()} m ON m.house_id = f.house_id
"""

MART_COMPACTION = (
    f"SELECT {COLUMNS}, count(*) AS copies FROM mart_listings GROUP BY ALL"
)

MART_RELOAD_LATE_DAYS = f"""
SELECT run_date, count(*) FILTER ({MEETS_MART_CONSTRAINTS} AND landed_at::DATE <= run_date) AS first_rows,
       count(*) FILTER ({MEETS_MART_CONSTRAINTS}) AS final_rows,
       count(DISTINCT house_id) FILTER ({MEETS_MART_CONSTRAINTS}) AS final_houses,
       bool_or(landed_at::DATE > run_date) AS reloaded
FROM {CLEANED} GROUP BY run_date
"""

BACKFILL_WITH_RESTART = f"""
SELECT run_date, count(*) AS rows_staged, count(*) FILTER (fits) AS rows_loaded,
       count(*) FILTER (NOT fits) AS rows_rejected,
       count(DISTINCT house_id) FILTER (fits) AS houses_loaded,
       count(maintenance_year) FILTER (fits) AS dated_rows,
       coalesce(sum(population) FILTER (fits), 0)::BIGINT AS residents
FROM (SELECT *, {MEETS_MART_CONSTRAINTS} AS fits FROM {CLEANED}) GROUP BY run_date
"""
