from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from rooftally.llm.training import sample_per_class


def test_downsamples_large_classes_and_preserves_small_classes(spark):
    label_expr = (
        "CASE WHEN id < 500 THEN 'rare' WHEN id % 10 > 0 THEN 'common' END AS label"
    )
    df = spark.range(20_500).selectExpr("id", label_expr)
    sample_df, class_counts = sample_per_class(df, xxhash64("id"), 500)
    sizes = Counter(row.label for row in sample_df.collect())
    assert class_counts == {"common": 18_000, "rare": 500}
    assert (
        sizes.keys() == class_counts.keys()
        and 480 <= sizes["common"] <= sizes["rare"] == 500
    )
    resampled_df, _ = sample_per_class(df.repartition(7), xxhash64("id"), 500)
    assert set(resampled_df.collect()) == set(sample_df.collect())


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        sample_per_class(spark.range(10_000).toDF("label"), xxhash64("label"), 10)
