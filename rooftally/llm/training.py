"""Size-limited per-class sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, pmod, row_number

MAX_CLASSES = 500

# Sample each class in strata of about this many rows, so no single task holds an entire class.
STRATUM_ROWS = 50


def sample_per_class(
    df: DataFrame, row_hash: Column, limit: int
) -> tuple[DataFrame, dict]:
    """Sample up to ``limit`` rows per non-null ``label``, preferring low ``row_hash`` values.

    Returns the sample and the total row count per label. Classes within the limit are kept in full.
    Rows whose hash is far too large to be selected are filtered out during the scan, so little
    more than the sample is shuffled.
    """
    if limit < 1:
        raise ValueError("a sample needs at least one row per class")
    df = df.filter(col("label").isNotNull())
    class_counts = dict(
        df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    if not class_counts:
        return df, class_counts

    class_count = create_map(
        *(lit(item) for pair in class_counts.items() for item in pair)
    )[col("label")]
    n_strata = max(limit // STRATUM_ROWS, 1)
    stratum_window = Window.partitionBy("label", pmod("lot", lit(n_strata))).orderBy(
        "lot"
    )
    sample = (
        df.withColumn("lot", row_hash)
        .filter(
            col("lot") / 2.0**64 + 0.5 <= (1.3 * limit + STRATUM_ROWS) / class_count
        )
        .withColumn("place", row_number().over(stratum_window))
        .filter((class_count <= limit) | (col("place") <= limit // n_strata))
        .drop("lot", "place")
    )
    return sample, class_counts
