"""Deterministic stratified sampling of the housing register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

# Hashes are bucketed by their leading bits, splitting each region evenly into 4096 buckets.
BUCKET_BITS = 12


def region_audit_sample(
    mart: DataFrame, houses_per_sample: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample one in ``houses_per_sample`` houses from each region, rounding up.

    Houses with the lowest seeded hashes are selected, so the sample does not depend on row order
    or duplicates. To avoid sorting a whole region in one task, per-bucket counts determine each
    hash bucket's quota, and only buckets with a positive quota are sorted.
    """
    hashed_houses = (
        mart.select("region", "house_id")
        .distinct()
        .withColumn("lot", xxhash64(lit(seed), "region", "house_id"))
        # Wrapping the region in a struct makes the join key null-safe.
        .select(
            struct("region", shiftright("lot", 64 - BUCKET_BITS).alias("number")).alias(
                "urn"
            ),
            "house_id",
            "lot",
        )
    )
    region_window = Window.partitionBy("urn.region")
    preceding_count = F.sum("count").over(region_window.orderBy("urn.number")) - col(
        "count"
    )
    quotas = (
        hashed_houses.groupBy("urn")
        .count()
        .withColumn("region_houses", F.sum("count").over(region_window))
        .withColumn(
            "quota", ceil(col("region_houses") / houses_per_sample) - preceding_count
        )
        .filter("quota > 0")
    )
    bucket_window = Window.partitionBy("urn").orderBy("lot", "house_id")
    return (
        hashed_houses.join(quotas, "urn")
        .withColumn("draw", row_number().over(bucket_window))
        .filter("draw <= quota")
        .select("urn.region", "house_id", "region_houses")
    )
