"""DuckDB SQL equivalents of the queries in ``rooftally.queries.history``."""

from rooftally.queries.shared_sql import (
    COLUMNS,
    MEETS_MART_CONSTRAINTS,
    MEAN_YEAR,
    days,
    houses,
    rows_equal,
)
from rooftally.schema import DIRTY_COLUMNS, LISTING_COLUMNS

_HOUSE_DAYS = f"""
house_days AS (
    FROM {houses(table="staged_listings", per="run_date, house_id")}
    JOIN {days("staged_listings")} USING (run_date))"""

_CHANGED = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in LISTING_COLUMNS
)

SNAPSHOT_CHANGES = f"""
WITH {_HOUSE_DAYS}
SELECT coalesce(b.run_date, a.next_run_date) AS run_date,
       coalesce(b.house_id, a.house_id) AS house_id,
       CASE WHEN a.house_id IS NULL THEN 'added' WHEN b.house_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN a.house_id = b.house_id THEN concat_ws(',', {_CHANGED}) END AS changed_columns
FROM (FROM house_days WHERE next_run_date IS NOT NULL) a
FULL JOIN (FROM house_days WHERE previous_run_date IS NOT NULL) b
    ON a.house_id = b.house_id AND a.next_run_date = b.run_date
WHERE NOT ({rows_equal("a", "b")})
"""

HOUSE_VERSION_HISTORY = f"""
WITH {_HOUSE_DAYS},
numbered AS (
    SELECT b.*, count(*) FILTER (a.house_id IS NULL)
                    OVER (PARTITION BY b.house_id ORDER BY b.run_date)::INTEGER AS version
    FROM house_days b
    LEFT JOIN house_days a ON a.next_run_date = b.run_date AND {rows_equal("a", "b")})
SELECT {COLUMNS}, version, min(run_date) AS valid_from,
       last(next_run_date ORDER BY run_date) AS valid_to
FROM numbered GROUP BY ALL
"""

SNAPSHOTS_FROM_HISTORY = (
    f"WITH {_HOUSE_DAYS} SELECT run_date, {COLUMNS} FROM house_days"
)

_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_value(h.{c} IGNORE NULLS) OVER so_far AS {c}" for c in DIRTY_COLUMNS
)
_FILLED_COUNT = " + ".join(
    f"(h.{c} IS NULL AND count(h.{c}) OVER so_far > 0)::INT" for c in DIRTY_COLUMNS
)

FILL_FROM_EARLIER_SNAPSHOTS = f"""
WITH {_HOUSE_DAYS}
SELECT run_date, house_id, {_FORWARD_FILLED_COLUMNS}, {_FILLED_COUNT} AS filled_count
FROM house_days h WINDOW so_far AS (PARTITION BY house_id ORDER BY run_date)
"""

INCREMENTAL_MART_REPORT = f"""
WITH mart AS (
    SELECT *, DATE '0001-01-01' AS run_date FROM mart_listings
    UNION ALL BY NAME FROM staged_listings WHERE {MEETS_MART_CONSTRAINTS})
SELECT d.run_date, region, count(*) AS objects_count, {MEAN_YEAR} AS mean_year,
       median(maintenance_year) AS median_year, max(square) FILTER (isfinite(square)) AS max_square
FROM {days("staged_listings")} d JOIN mart ON mart.run_date <= d.run_date
GROUP BY d.run_date, region
"""
