"""Text normalization for names and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

# Matches tab through carriage return, space and non-breaking space.
WHITE_SPACE = r"[\x09-\x0d\x20\xa0]+"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, WHITE_SPACE, " "))


def normal_form(text: Column | str) -> Column:
    """Lowercase ``text`` and normalize its whitespace. Homoglyphs remain distinct."""
    return normalize_whitespace(lower(text))


def mask_digit_runs(text: Column | str) -> Column:
    """Replace each run of ASCII digits with a single 9: ``1204,5`` becomes ``9,9``."""
    return regexp_replace(text, "[0-9]+", "9")
