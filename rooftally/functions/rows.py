"""Expressions for comparing entire listing rows.

Equality follows Spark's semantics for structs and grouping keys: null equals null, NaN equals NaN,
-0.0 equals 0.0 and strings must match exactly.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, nullif, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rooftally.schema import CLEAN_SCHEMA


def encode_double_sql(expr: str) -> str:
    """Return SQL that encodes a double as a string, with distinct strings for distinct values.

    Formatting doubles is slow in the JVM, so values with few decimal places are scaled by 1e7 and
    formatted as integers. All other encodings contain a decimal point or a letter, so the two
    forms cannot collide.
    """
    scaled = f"rint({expr} * 1e7)"
    fits_fixed_point = f"abs({expr}) < 1e11 AND {scaled} / 1e7 = {expr}"
    return f"if({fits_fixed_point}, string(bigint({scaled})), string({expr}))"


def _encode_field_sql(field: StructField) -> str:
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        encoded = f"concat(octet_length({quoted_name}), ':', {quoted_name})"
    elif isinstance(field.dataType, DoubleType):
        encoded = encode_double_sql(quoted_name)
    else:
        encoded = f"string({quoted_name})"
    return f"coalesce({encoded}, '')"


def fingerprint(schema: StructType = CLEAN_SCHEMA) -> Column:
    """Compute a 32-byte SHA-256 row hash to shuffle in place of the columns in ``schema``.

    Strings are length-prefixed and hashed in full, so distinct rows never share an encoding.
    """
    fields_sql = ", ".join(_encode_field_sql(field) for field in schema)
    # Keep the hash non-nullable, or Spark recomputes it for a null filter on each side of a join.
    return F.expr(
        f"coalesce(unhex(sha2(concat_ws('|', {fields_sql}), 256)), X'')"
    ).alias("fingerprint")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none is true."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))
