"""Reconciliation of staged snapshots against the mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, isnull, when

from rooftally.functions.mart_rules import fits_mart
from rooftally.functions.measures import sum_or_zero
from rooftally.functions.rows import fingerprint
from rooftally.runtime import union_all


def reconcile(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Count each day's staged rows that cannot be loaded, match the mart, differ or are absent.

    ``mart_only_houses`` counts mart houses missing from that day's snapshot. Each input is scanned
    once, and fingerprints are shuffled instead of full rows. The mart is treated as an extra
    snapshot with a null ``run_date``. Duplicates are aggregated first, so each window partition
    has at most one row per day.
    """
    is_mart = isnull("run_date")

    def exists_in_mart(*keys: str) -> Column:
        return bool_or(is_mart).over(Window.partitionBy(*keys))

    valid_row_fingerprint = when(fits_mart(), fingerprint()).alias("fingerprint")
    sources = [
        staged.select("run_date", "house_id", valid_row_fingerprint),
        mart.select("house_id", fingerprint()),
    ]
    house_counts = (
        union_all(sources)
        .groupBy("run_date", "house_id", "fingerprint")
        .count()
        .withColumn("matches", exists_in_mart("house_id", "fingerprint"))
        .groupBy("run_date", "house_id")
        .agg(
            sum_or_zero(expr("if(fingerprint IS NULL, count, 0)")).alias("unfit"),
            sum_or_zero(expr("if(matches, count, 0)")).alias("matched"),
            sum_or_zero(expr("if(fingerprint IS NULL OR matches, 0, count)")).alias(
                "others"
            ),
        )
        .withColumn("known", exists_in_mart("house_id"))
    )
    daily_counts = house_counts.groupBy("run_date").agg(
        F.sum("unfit").alias("unfit_rows"),
        F.sum("matched").alias("matched_rows"),
        F.sum(expr("if(known, others, 0)")).alias("differing_rows"),
        F.sum(expr("if(known, 0, others)")).alias("absent_rows"),
        count_if("known").alias("known_houses"),
    )
    mart_house_count = F.max("known_houses").over(Window.partitionBy())
    return (
        daily_counts.withColumn(
            "mart_only_houses", mart_house_count - col("known_houses")
        )
        .filter(~is_mart)
        .drop("known_houses")
    )
