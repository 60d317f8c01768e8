"""Pieces of DuckDB SQL that several of the ``*_sql`` modules use.

DuckDB sorts nulls last unless told otherwise, so every order below says where they go.
"""

from rooftally.schema import ATTRIBUTE_COLUMNS, LISTING_COLUMNS

COLUMNS = ", ".join(LISTING_COLUMNS)

ORDER_BY_ATTRIBUTES_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in ATTRIBUTE_COLUMNS
)

MEETS_MART_CONSTRAINTS = """coalesce(
    house_id BETWEEN 0 AND 4294967295
    AND coalesce(maintenance_year, 0) BETWEEN 0 AND 65535
    AND coalesce(population, 0) BETWEEN 0 AND 65535, false)"""

VALID_POINT = """(
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0))"""

USABLE_SQUARE = "(isfinite(square) AND square > 0)"

DECADE = "CAST(floor(maintenance_year / 10) * 10 AS INTEGER)"

# Half up to two decimals, in whole numbers so that no binary fraction decides a tie.
MEAN_YEAR = """CAST(
    sign(sum(maintenance_year))
    * ((200 * abs(sum(maintenance_year)) + count(maintenance_year))
       // (2 * nullif(count(maintenance_year), 0))) AS DOUBLE) / 100"""

YEAR = r"""CASE
    WHEN regexp_matches(maintenance_year, '1[89]\d\d|20[01]\d|202[0-5]')
        THEN regexp_extract(maintenance_year, '1[89]\d\d|20[01]\d|202[0-5]')::INTEGER
    WHEN regexp_matches(maintenance_year, '(\d\d\.){2}\d\d')
        THEN 1925
             + (right(regexp_extract(maintenance_year, '(\d\d\.){2}\d\d'), 2)::INTEGER + 75) % 100
    ELSE TRY_CAST(regexp_extract(maintenance_year, '9[5-9]\d') AS INTEGER) + 1000
END"""

_SQUARE_TEXT = (
    r"regexp_replace(replace(square, ' ', ''), '^[\x00-\x1f]+|[\x00-\x1f]+$', '', 'g')"
)

# Hexadecimal floats, which the rule also reads, are left to its unit tests.
SQUARE = rf"""CASE
    WHEN regexp_full_match({_SQUARE_TEXT}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
        THEN TRY_CAST(rtrim({_SQUARE_TEXT}, 'dDfF') AS DOUBLE)
    WHEN regexp_full_match({_SQUARE_TEXT}, '(?i:nan)|[+-]NaN') THEN 'NaN'::DOUBLE
    WHEN regexp_full_match({_SQUARE_TEXT}, '(?i)\+?inf(inity)?') THEN 'Infinity'::DOUBLE
    WHEN regexp_full_match({_SQUARE_TEXT}, '(?i)-inf(inity)?') THEN '-Infinity'::DOUBLE
END"""

_COUNT_TEXT = r"""regexp_replace(
    replace(population, ' ', ''), '^[[:cntrl:]]+|[[:cntrl:]]+$', '', 'g')"""

POPULATION = rf"""CASE
    WHEN regexp_full_match({_COUNT_TEXT}, '[+-]?\d+(\.\d*)?')
        THEN TRY_CAST(split_part({_COUNT_TEXT}, '.', 1) AS INTEGER)
    WHEN regexp_full_match({_COUNT_TEXT}, '[+-]?\.\d*') THEN 0
END"""

SERVICE_ID = r"""TRY_CAST(regexp_extract(
    communal_service_id, '^(\d+(\.\d+)?)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS DOUBLE)"""

CLEANED = f"""(
    SELECT * REPLACE (
        {YEAR} AS maintenance_year,
        {SQUARE} AS square,
        {POPULATION} AS population,
        {SERVICE_ID} AS communal_service_id)
    FROM raw_listings)"""

# The texts of a row after they have passed through a staged CSV file.
CSV_ROUNDTRIP_COLUMNS = ", ".join(
    rf"nullif(regexp_replace({name}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS {name}"
    for name in ("region", "locality_name", "address", "full_address", "description")
)


def houses(
    where: str = "true", table: str = "mart_listings", per: str = "house_id"
) -> str:
    """A subquery of each house's greatest row among those that satisfy ``where``."""
    return f"""(
    SELECT * FROM {table} WHERE house_id IS NOT NULL AND {where}
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {ORDER_BY_ATTRIBUTES_DESC}) = 1)"""


def days(table: str) -> str:
    """A subquery of a table's run dates, each with the one before and after."""
    return f"""(
    SELECT run_date,
           lag(run_date) OVER (ORDER BY run_date) AS previous_run_date,
           lead(run_date) OVER (ORDER BY run_date) AS next_run_date
    FROM (SELECT DISTINCT run_date FROM {table}))"""


def rows_equal(left: str, right: str) -> str:
    """A condition that two aliases agree in all listing columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in LISTING_COLUMNS
    )


def normal_form(text: str) -> str:
    """``text`` without differences of case and spacing."""
    return (
        rf"trim(regexp_replace(lower({text}), '[\x09-\x0d \x{{a0}}]+', ' ', 'g'), ' ')"
    )


def distance_metres(left: str, right: str) -> str:
    """The great-circle distance between the points of two aliases."""
    return f"""(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)))))"""
