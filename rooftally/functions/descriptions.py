"""Extract building attributes that appear only in the register's free-text description.

Example description: ``Панельный дом, этажей: 5, подъездов: 4. Кровля рулонная.`` Each attribute is
matched case-insensitively anywhere in the text, and is null if not found.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Patterns for the wall material, floor count and entrance count.
WALLS_PATTERN = r"(?iu)(?<!\p{L})(\p{L}++)(?<=[ыио]й) дом(?!\p{L})"
FLOORS_PATTERN = r"(?iu)этажей: ?([0-9]{1,3})(?![0-9])"
ENTRANCES_PATTERN = r"(?iu)подъездов: ?([0-9]{1,3})(?![0-9])"


def walls(description: Column | str = "description") -> Column:
    """Extract the wall material as a lowercase adjective, such as ``панельный``."""
    return lower(_extract_or_null(description, WALLS_PATTERN)).alias("walls")


def floors(description: Column | str = "description") -> Column:
    """Extract the number of floors."""
    return _extract_or_null(description, FLOORS_PATTERN).cast("int").alias("floors")


def entrances(description: Column | str = "description") -> Column:
    """Extract the number of entrances."""
    return (
        _extract_or_null(description, ENTRANCES_PATTERN).cast("int").alias("entrances")
    )


def _extract_or_null(description: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(description, pattern, 1), lit(""))
