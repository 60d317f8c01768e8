"""Data skew detection and mitigation.

A group is skewed if it has more rows than ``spark.rooftally.maxGroupRows``. Non-skewed groups may
be processed in a single task; skewed groups are distributed across the cluster. The setting affects
only how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

MAX_GROUP_ROWS_SETTING = "spark.rooftally.maxGroupRows"
MAX_GROUP_ROWS = 200_000

# Maximum number of keys this library explicitly broadcasts.
BROADCAST_ROWS = 100_000

# Expected number of rows sampled from a group at the skew threshold. The probability of
# misclassifying a group twice that size as non-skewed is below 1e-50.
SKEW_SAMPLE_ROWS = 400


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys and their estimated ``group_rows``, or None if there are none.

    Group sizes are estimated from a small random sample to avoid a full shuffle. If more than
    ``BROADCAST_ROWS`` groups are skewed, the smaller ones are treated as non-skewed: each holds
    less than 1/100,000 of the rows. Keys must not be null.
    """
    spark = df.sparkSession
    sample_fraction = min(SKEW_SAMPLE_ROWS / get_max_group_rows(spark), 1.0)
    skewed_keys = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / sample_fraction).alias("group_rows"))
        .filter(col("group_rows") > get_max_group_rows(spark))
        .orderBy(desc("group_rows"))
        .limit(BROADCAST_ROWS)
    )
    # Collect to the driver so that every downstream use sees the same groups.
    collected = skewed_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(collected, skewed_keys.schema))
        if collected.num_rows
        else None
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows; the latter is None if no group is skewed."""
    keys = list(keys)
    skewed_keys = find_skewed_groups(df, keys)
    if skewed_keys is None:
        return df, None
    return df.join(skewed_keys, keys, "left_anti"), df.join(
        skewed_keys, keys, "left_semi"
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup_df`` of any size that has one row per join key.

    Skewed keys are salted, and the matching lookup row is replicated for each salt value.
    ``df`` is read twice, so it should be a stored table or cheap to compute.
    """
    keys = list(keys)
    skewed_keys = find_skewed_groups(df, keys)
    if skewed_keys is None:
        return df.join(lookup_df, keys, how)
    num_salts = coalesce(
        ceil(col("group_rows") / get_max_group_rows(df.sparkSession)), lit(1)
    )
    # Salting by input partition id spreads even identical rows and is stable across task retries.
    salted = df.join(skewed_keys, keys, "left").withColumn(
        "slice", spark_partition_id() % num_salts
    )
    replicated = lookup_df.join(skewed_keys, keys, "left").withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted.drop("group_rows").join(
        replicated.drop("group_rows"), [*keys, "slice"], how
    )
    return joined.drop("slice")
