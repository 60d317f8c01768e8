"""Deduplication of repeated and conflicting rows.

Every operator is an aggregation, so duplicates of a frequent row or id are combined within each
input partition before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, isnotnull, struct

from rooftally.schema import ATTRIBUTE_COLUMNS, LISTING_COLUMNS


def select_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``columns`` with nulls lowest and NaN highest.

    The result depends only on values, so it is deterministic across row orders and task retries.
    """
    max_row = F.max(struct(*columns)).alias("winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "winner.*")


def deduplicate_houses(
    listings: DataFrame,
    columns: Sequence[str] = ATTRIBUTE_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` of each house's maximum row, in schema order, within each ``per`` group.

    Columns after the last requested one cannot affect the result and are not read.
    """
    order_columns = ATTRIBUTE_COLUMNS[: 1 + max(map(ATTRIBUTE_COLUMNS.index, columns))]
    listings_with_id = listings.filter(isnotnull("house_id"))
    return select_max_row_per_key(
        listings_with_id, [*per, "house_id"], order_columns
    ).select(*per, "house_id", *columns)


def count_copies(listings: DataFrame) -> DataFrame:
    """Return each distinct listing row with its occurrence count in ``copies``."""
    return listings.groupBy(*LISTING_COLUMNS).agg(count("*").alias("copies"))


def deduplicate_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the minimum row for each ``fingerprint`` that is not in ``existing_df``.

    Deduplication and the anti-join share a single shuffle, to which ``existing_df`` contributes
    only its fingerprints.
    """
    columns = [name for name in df.columns if name != "fingerprint"]
    incoming_df = df.select("fingerprint", struct(*columns).alias("row"))
    return (
        incoming_df.unionByName(
            existing_df.select("fingerprint"), allowMissingColumns=True
        )
        .groupBy("fingerprint")
        .agg(F.min("row").alias("first"), bool_and(isnotnull("row")).alias("unseen"))
        .filter("unseen")
        .select("first.*", "fingerprint")
    )
