"""Helpers for building document keys and applying per-document results to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rooftally.runtime import materialize_with_metric

# Spark SQL type of ``document_key``.
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Word separators: the space and the ASCII control characters from tab to carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"


def document_key() -> Column:
    """Return a non-null composite key that identifies documents even with null or duplicate ids.

    Rows with the same id and text share a key, and therefore share every result computed for it.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def sanitized_text() -> Column:
    """Return the text with invalid UTF-8 replaced, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit("")))


def select_key_and_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and its ``text`` as bytes."""
    return docs.select(document_key().alias("key"), text_bytes().alias("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a column, replacing any of the same name."""
    temp_name = unique_column_name(df, "facts")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``keys``."""
    key_name = unique_column_name(docs, "key")
    join_keys = keys.select(col("key").alias(key_name))
    return docs.join(join_keys, document_key() == col(key_name), "left_anti")


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per ``key`` in ``keys``, choosing arbitrarily among duplicates.

    ``keys`` must list each key once, with ``rows`` as an upper bound on its document count. Only
    keys that may have duplicates are grouped, and those are partially aggregated before the shuffle.
    No step depends on join partitioning, so Spark is free to split a skewed key across tasks.
    """
    key_name = unique_column_name(docs, "key")
    keys, has_duplicates = materialize_with_metric(
        keys.select("key", "rows"), F.max("rows") > 1
    )

    def filter_by_keys(selected_keys: DataFrame) -> DataFrame:
        join_keys = selected_keys.select(col("key").alias(key_name))
        return docs.join(join_keys, document_key() == col(key_name), "left_semi")

    if not has_duplicates:
        return filter_by_keys(keys)
    duplicates = filter_by_keys(keys.filter("rows > 1")).select(
        struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("row.doc_id", xxhash64("row.text")).agg(
        first("row").alias("row")
    )
    return filter_by_keys(keys.filter("rows = 1")).union(deduplicated.select("row.*"))
