"""Running totals over groups of any size, without sorting a whole group in one task.

Rows are ordered by a 64-bit hash (``lot``). The hash range is split into equal-width buckets. A
small table holds the cumulative total preceding each bucket, so each bucket is sorted on its own.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from rooftally.llm.documents import unique_column_name
from rooftally.runtime import materialize

MIN_BUCKETS = 256


@dataclass(frozen=True)
class ShuffledOrder:
    """Orders rows within each ``group`` by the hash ``lot``, breaking ties with ``tie``.

    A row's offset is the total ``weight`` of the preceding rows in its group.
    """

    group: Column
    lot: Column
    tie: Column
    weight: Column

    @property
    def position(self) -> Column:
        return array(self.lot, self.tie)

    def with_offset(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's offset as ``output_col``. Tied rows are accumulated one after another."""
        cell_col, position_col, weight_col, bucket_offset_col = (
            unique_column_name(df, base_name)
            for base_name in ("cell", "position", "weight", "before")
        )
        temp_cols = {
            cell_col: self._cell(df),
            position_col: self.position,
            weight_col: self.weight,
        }
        cumulative_window = (
            Window.partitionBy(cell_col)
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            df.withColumns(temp_cols)
            .join(
                self._buckets(df)
                .select("cell", "before")
                .toDF(cell_col, bucket_offset_col),
                cell_col,
            )
            .withColumn(
                output_col,
                col(bucket_offset_col)
                + F.sum(weight_col).over(cumulative_window)
                - col(weight_col),
            )
            .drop(bucket_offset_col, *temp_cols)
        )

    def prefix_ends(self, df: DataFrame, limit: Column) -> DataFrame:
        """For each ``group``, return the ``last`` position whose offset is below its ``limit``.

        A group is returned only if its limit is positive and at most its total weight. Only the
        bucket containing the limit is shuffled.
        """
        cutoff_buckets = materialize(
            self._buckets(df, F.max(limit).alias("limit"))
            .filter("before < limit AND limit <= before + weight")
            .select("cell", expr("limit - before AS room"))
        )
        preceding_window = (
            Window.partitionBy("cell")
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.select(self._cell(df), self.position, self.weight)
            .toDF("cell", "position", "weight")
            .join(cutoff_buckets, "cell")
            .withColumn(
                "taken", coalesce(F.sum("weight").over(preceding_window), lit(0))
            )
            .filter("taken < room")
            .groupBy("cell.group")
            .agg(F.max("position").alias("last"))
        )

    def _cell(self, df: DataFrame) -> Column:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        scaled_hash = (shiftright(self.lot, 32) + 2**31) * max(
            num_partitions, MIN_BUCKETS
        )
        return struct(
            self.group.alias("group"), shiftright(scaled_hash, 32).alias("bucket")
        )

    def _buckets(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the total ``weight`` and offset (``before``) of each (group, bucket) ``cell``."""
        cumulative_window = Window.partitionBy("cell.group").orderBy("cell.bucket")
        return (
            df.groupBy(self._cell(df).alias("cell"))
            .agg(F.sum(self.weight).alias("weight"), *extra_aggs)
            .withColumn(
                "before", F.sum("weight").over(cumulative_window) - col("weight")
            )
        )


def text_tiebreaker(df: DataFrame) -> Column:
    """Return a hash of ``text`` for breaking sort ties, or a constant if the column is missing."""
    return xxhash64("text" if "text" in df.columns else lit(0))
