"""Recovery of missing house ids in staged rows by address matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from rooftally.functions.text import normal_form
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize
from rooftally.schema import LISTING_COLUMNS


def recover_ids(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Return staged rows with a null id, adding a ``candidates`` count and a ``recovered_id``.

    A candidate is a mart house with the same full address, ignoring case and spacing, that is not
    already in that day's snapshot. An id is recovered only if there is exactly one candidate. Null
    and blank addresses never match. Candidates are computed once per day and address, not per row.
    """
    address_key = coalesce(normal_form("full_address"), lit("")).alias("site")
    missing_id_rows = staged.filter(isnull("house_id"))
    keyed_rows = materialize(
        missing_id_rows.select("run_date", *LISTING_COLUMNS, address_key)
    )
    dates_by_address = materialize(
        keyed_rows.filter("site != ''")
        .groupBy("site")
        .agg(collect_set("run_date").alias("days"))
    )
    existing_ids = (
        staged.filter(isnotnull("house_id")).select("run_date", "house_id").distinct()
    )
    candidates = (
        mart.select(address_key, "house_id")
        .join(dates_by_address, "site")
        .select("site", "house_id", explode("days").alias("run_date"))
        .distinct()
        .join(existing_ids, ["run_date", "house_id"], "left_anti")
        .groupBy("run_date", "site")
        .agg(count("*").alias("candidates"), F.min("house_id").alias("first_id"))
    )
    return lookup(keyed_rows, candidates, ["run_date", "site"], "left").select(
        "run_date",
        *LISTING_COLUMNS,
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("first_id")).alias("recovered_id"),
    )
