"""DuckDB SQL equivalents of the queries in ``rooftally.queries.quality``."""

from rooftally.queries.shared_sql import (
    COLUMNS,
    DECADE,
    MEETS_MART_CONSTRAINTS,
    POPULATION,
    SERVICE_ID,
    SQUARE,
    USABLE_SQUARE,
    YEAR,
    days,
    normal_form,
    rows_equal,
)
from rooftally.schema import DIRTY_COLUMNS, LISTING_COLUMNS

# Unpivot to one row per raw record and cleaned column.
_CELLS = " UNION ALL ".join(
    f"""SELECT run_date, source_file, '{name}' AS column_name, {name} AS text,
               ({rule}) IS NOT NULL AS readable FROM raw_listings"""
    for name, rule in zip(DIRTY_COLUMNS, (YEAR, SQUARE, POPULATION, SERVICE_ID))
)

CLEANING_LOSS_REPORT = f"""
SELECT *, unparsed / (missing + placeholder + parsed + unparsed) AS unparsed_share
FROM (
    SELECT run_date, column_name,
           count(*) FILTER (text IS NULL OR replace(text, ' ', '') = '') AS missing,
           count(*) FILTER (text = '—') AS placeholder,
           count(*) FILTER (readable) AS parsed,
           count(*) FILTER (NOT readable AND text <> '—' AND replace(text, ' ', '') <> '')
               AS unparsed
    FROM ({_CELLS}) GROUP BY run_date, column_name)
"""

UNPARSED_VALUE_SHAPES = f"""
SELECT column_name, regexp_replace(text, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
       count(DISTINCT text) AS distinct_values, min(text) AS example,
       min(run_date) AS first_run_date
FROM ({_CELLS}) WHERE text IS NOT NULL AND NOT readable GROUP BY ALL
"""

RECOVERABLE_VALUES = rf"""
WITH mended AS (
    SELECT column_name, text, count(*) AS row_count,
           regexp_replace(text, '[\x{{a0}}\x{{202f}}]', ' ', 'g') AS spaced,
           regexp_replace(spaced, '(?i)(кв\.? ?м|м²|м2|человек|чел)\.? *$', '') AS bare,
           regexp_replace(bare, '(\d),(\d\d? *)$', '\1.\2') AS square, square AS population
    FROM ({_CELLS}) WHERE NOT readable GROUP BY column_name, text)
SELECT column_name, text AS raw_value,
       CASE column_name WHEN 'square' THEN {SQUARE} WHEN 'population' THEN {POPULATION}
       END AS number,
       concat_ws(',', if(spaced <> text, 'no_break_space', NULL), if(bare <> spaced, 'unit', NULL),
                 if(square <> bare, 'decimal_comma', NULL)) AS notations,
       row_count
FROM mended WHERE number IS NOT NULL
"""

INFERRED_COLUMN_TYPES = rf"""
WITH kinds AS (
    SELECT *, CASE WHEN text IS NULL OR text = '' THEN 1
                   WHEN regexp_full_match(text, '[+-]?\d{{1,18}}') THEN 2
                   WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 3
                   ELSE 4 END AS kind
    FROM ({_CELLS}))
SELECT run_date, source_file, column_name, count(*) FILTER (kind = 2) AS integer_values,
       count(*) FILTER (kind = 3) AS decimal_values, count(*) FILTER (kind = 4) AS text_values,
       ['empty', 'bigint', 'double', 'string'][max(kind)] AS inferred_type
FROM kinds GROUP BY run_date, source_file, column_name
"""

_NUMBER_PROFILE = """
SELECT run_date, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       NULL::BIGINT AS empty_count, NULL::INTEGER AS max_length
FROM raw_listings GROUP BY run_date
"""

_TEXT_PROFILE = """
SELECT run_date, '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}),
       count(*) FILTER ({name} = ''), max(length({name}))::INTEGER
FROM raw_listings GROUP BY run_date
"""

SNAPSHOT_COLUMN_PROFILE = "UNION ALL".join(
    [_NUMBER_PROFILE.format(name=name) for name in LISTING_COLUMNS[:3]]
    + [_TEXT_PROFILE.format(name=name) for name in LISTING_COLUMNS[3:]]
)

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in LISTING_COLUMNS
)

REPEATED_HOUSE_IDS = f"""
SELECT run_date, house_id, count(*) AS row_count, count(DISTINCT source_file) AS files,
       count(DISTINCT ({COLUMNS})) AS versions,
       nullif(concat_ws(',', {_DIFFERING}), '') AS differing_columns
FROM raw_listings WHERE house_id IS NOT NULL GROUP BY run_date, house_id HAVING count(*) > 1
"""

REGION_VOLUME_GATE = f"""
SELECT *, current_rows / nullif(previous_rows, 0) AS ratio,
       2 * current_rows < previous_rows AS failed
FROM (
    SELECT d.run_date, region, previous_run_date,
           count(*) FILTER (r.run_date = previous_run_date) AS previous_rows,
           count(*) FILTER (r.run_date = d.run_date) AS current_rows
    FROM {days("raw_listings")} d
    JOIN raw_listings r ON r.run_date BETWEEN previous_run_date AND d.run_date
    GROUP BY d.run_date, region, previous_run_date)
"""

DECADE_DISTRIBUTION_DRIFT = f"""
WITH counts AS (
    SELECT d.run_date, region, previous_run_date, {DECADE} AS decade,
           count(*) FILTER (s.run_date = previous_run_date) AS earlier,
           count(*) FILTER (s.run_date = d.run_date) AS later
    FROM {days("staged_listings")} d
    JOIN staged_listings s ON s.run_date BETWEEN previous_run_date AND d.run_date
    WHERE region IS NOT NULL AND maintenance_year IS NOT NULL GROUP BY 1, 2, 3, 4),
totals AS (
    SELECT *, (sum(earlier) OVER (PARTITION BY run_date, region))::BIGINT AS previous_rows,
           (sum(later) OVER (PARTITION BY run_date, region))::BIGINT AS current_rows
    FROM counts)
SELECT run_date, region, previous_run_date, previous_rows, current_rows,
       sum(abs(earlier / previous_rows - later / current_rows)) / 2 AS drift
FROM totals WHERE previous_rows > 0 AND current_rows > 0 GROUP BY ALL
"""

STAGED_MART_RECONCILIATION = f"""
WITH judged AS (
    SELECT run_date,
           CASE WHEN NOT {MEETS_MART_CONSTRAINTS} THEN 'unfit'
                WHEN EXISTS (FROM mart_listings m WHERE {rows_equal("m", "s")}) THEN 'matched'
                WHEN house_id IN (SELECT house_id FROM mart_listings) THEN 'differing'
                ELSE 'absent' END AS verdict
    FROM staged_listings s)
SELECT run_date, count(*) FILTER (verdict = 'unfit') AS unfit_rows,
       count(*) FILTER (verdict = 'matched') AS matched_rows,
       count(*) FILTER (verdict = 'differing') AS differing_rows,
       count(*) FILTER (verdict = 'absent') AS absent_rows,
       (SELECT count(*) FROM (
            SELECT house_id FROM mart_listings
            EXCEPT SELECT house_id FROM staged_listings s WHERE s.run_date = judged.run_date)
       ) AS mart_only_houses
FROM judged GROUP BY run_date
"""

SQUARE_OUTLIERS = f"""
WITH sized AS (
    SELECT *, ln(square) AS size FROM staged_listings WHERE region IS NOT NULL AND {USABLE_SQUARE}),
quartiles AS (
    SELECT run_date, region, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.75) AS q3
    FROM sized GROUP BY ALL HAVING min(size) < max(size)),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT run_date, region, house_id, address, square, if(size < low, 'low', 'high') AS side,
       exp(if(size < low, low, high)) AS fence_square
FROM sized JOIN fences USING (run_date, region) WHERE size < low OR size > high
"""

TYPICAL_AREA_PER_RESIDENT = f"""
WITH RECURSIVE trimmed AS (
    SELECT run_date, region, count(*) AS rows_in, 0 AS rounds, list(square / population) AS ratios
    FROM staged_listings WHERE region IS NOT NULL AND {USABLE_SQUARE} AND population > 0
    GROUP BY run_date, region
    UNION ALL
    SELECT run_date, region, rows_in, rounds + 1, kept
    FROM (
        SELECT *, [r FOR r IN ratios IF abs(ln(r) - centre) <= 3 * deviation] AS kept
        FROM (
            SELECT *, list_avg([ln(r) FOR r IN ratios]) AS centre,
                   list_stddev_samp([ln(r) FOR r IN ratios]) AS deviation
            FROM trimmed WHERE list_min(ratios) < list_max(ratios)))
    WHERE len(kept) < len(ratios))
SELECT run_date, region, rows_in, len(ratios) AS rows_kept, rounds,
       exp(list_avg([ln(r) FOR r IN ratios])) AS typical_ratio,
       list_min(ratios) AS min_ratio, list_max(ratios) AS max_ratio
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY run_date, region)
"""

REGION_SPELLING_VARIANTS = f"""
SELECT *, (sum(row_count) OVER (PARTITION BY normal_form))::BIGINT AS group_rows,
       first(region) OVER (PARTITION BY normal_form ORDER BY row_count DESC, region)
           AS canonical_region
FROM (
    SELECT region, {normal_form("region")} AS normal_form, count(*) AS row_count
    FROM raw_listings GROUP BY region)
WHERE normal_form <> ''
"""

# DuckDB's levenshtein counts bytes, so check for a character edit distance of 1 explicitly.
STREET_SPELLING_REPAIRS = """
WITH streets AS (
    SELECT region, locality_name, trim(lower(split_part(address, ',', 1)), ' ') AS street,
           count(DISTINCT house_id) AS houses
    FROM raw_listings WHERE house_id IS NOT NULL AND street <> '' GROUP BY ALL)
SELECT region, locality_name, a.street, a.houses,
       b.street AS suggested_street, b.houses AS suggested_houses
FROM streets a JOIN streets b USING (region, locality_name)
WHERE b.houses > a.houses AND abs(length(a.street) - length(b.street)) <= 1
  AND list_bool_or([
      left(a.street, i) = left(b.street, i)
      AND (substr(a.street, i + 2) IN (substr(b.street, i + 1), substr(b.street, i + 2))
           OR substr(a.street, i + 1) = substr(b.street, i + 2))
      FOR i IN range(length(a.street) + 1)])
QUALIFY row_number() OVER (
    PARTITION BY region, locality_name, a.street ORDER BY b.houses DESC, b.street) = 1
"""
