"""Cleaning rules that parse the register's free-text fields into numbers.

Unparseable values become null and never fail a job, regardless of ANSI mode. Values are checked
against a regex before casting, because each failed cast throws a costly exception in the JVM.
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    when,
)

# The register uses an em dash for unknown values.
PLACEHOLDER = "—"

# Accepted ranges for four-digit years and for years missing their first digit.
FULL_YEARS = range(1800, 2026)
TRUNCATED_YEARS = range(1950, 2000)

# Matches the two-digit year in a date such as 01.06.98.
YEAR_OF_DATE = r"(?<=[0-9]{2}\.[0-9]{2}\.)[0-9]{2}"

# Two-digit years below the pivot map to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 25

# A company ID is a plain unsigned number. In Java, $ also matches before one trailing line break.
PLAIN_NUMBER = r"^[0-9]+(?:\.[0-9]+)?$"

_DOUBLE_CANDIDATE = r"^[0-9A-Za-z.+\-\x00-\x1f]++\z"
_INTEGER_PART = r"^\p{Cntrl}*+([+-]?[0-9]++)(?:\.[0-9]*+)?\p{Cntrl}*+\z"
_ONLY_FRACTION = r"^\p{Cntrl}*+[+-]?\.[0-9]*+\p{Cntrl}*+\z"


def _extract_or_null(text: Column, pattern: str, group: int = 0) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _remove_spaces(text: Column) -> Column:
    return replace(text, lit(" "))


def _build_number_pattern(numbers: Iterable[int | str]) -> str:
    """Build a compact regex for ascending numbers of equal length, e.g. ``1[89][0-9][0-9]``."""
    digits_by_suffix = defaultdict(str)
    for first_digit, group in groupby(
        filter(None, map(str, numbers)), key=lambda digits: digits[0]
    ):
        digits_by_suffix[
            _build_number_pattern(digits[1:] for digits in group)
        ] += first_digit
    branches = [
        (digits if len(digits) == 1 else f"[{digits.replace('0123456789', '0-9')}]")
        + suffix
        for suffix, digits in digits_by_suffix.items()
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def clean_year(
    text: Column,
    full_years: range = FULL_YEARS,
    century_pivot: int = CENTURY_PIVOT,
    truncated_years: range = TRUNCATED_YEARS,
) -> Column:
    """Parse the construction year in ``text`` as an int.

    Tries a four-digit year, then a date's two-digit year, then a year missing its first digit.
    Each format can match anywhere, even inside a longer number, and its leftmost match is used:
    ``1950-1960`` gives 1950, ``01.06.98`` gives 1998 and ``967`` gives 1967. If a date's four-digit
    year is out of range, the year's first two digits are used: ``01.01.2030`` gives 2020.
    """

    def extract_int(pattern: str) -> Column:
        return regexp_extract(text, pattern, 0).cast("int")

    truncated_pattern = _build_number_pattern(year - 1000 for year in truncated_years)
    min_year = 1900 + century_pivot
    return coalesce(
        _extract_or_null(text, _build_number_pattern(full_years)).cast("int"),
        when(
            text.rlike(YEAR_OF_DATE),
            pmod(extract_int(YEAR_OF_DATE) - min_year, 100) + min_year,
        ),
        when(text.rlike(truncated_pattern), extract_int(truncated_pattern) + 1000),
    )


def clean_decimal(text: Column) -> Column:
    """Parse a double, allowing spaces as thousands separators: ``1 234.5`` gives 1234.5.

    Exponents, NaN and Infinity are supported. Decimal commas, non-breaking spaces and units are not.
    """
    stripped = _remove_spaces(text)
    return when(stripped.rlike(_DOUBLE_CANDIDATE), stripped.try_cast("double"))


def clean_integer(text: Column) -> Column:
    """Parse an int, allowing spaces as thousands separators.

    Fractions are truncated, never rounded: ``12.9`` gives 12 and ``.5`` gives 0. Exponents and
    values that overflow 32 bits give null.
    """
    stripped = _remove_spaces(text)
    integer_part = _extract_or_null(stripped, _INTEGER_PART, 1).try_cast("int")
    return coalesce(integer_part, when(stripped.rlike(_ONLY_FRACTION), 0))


def clean_numeric_id(text: Column) -> Column:
    """Parse a purely numeric ID as a double. Values with signs or spaces give null."""
    return _extract_or_null(text, PLAIN_NUMBER).cast("double")


CLEANING_RULES = {
    "maintenance_year": clean_year,
    "square": clean_decimal,
    "population": clean_integer,
    "communal_service_id": clean_numeric_id,
}
