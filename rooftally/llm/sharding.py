"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only DataFrame functions.

A row's shard depends only on its key and the shard count, so no hash ring is needed. Scaling from
n to n + 1 shards moves 1/(n + 1) of the rows, all of them to the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rooftally.llm.offsets import ShuffledOrder, text_tiebreaker

# Multiplier of the 64-bit linear congruential generator (LCG) used in the paper.
MULTIPLIER = 2862933555777941757

# A key needs about ln(num_shards) jumps. Exceeding this limit (probability < 1e-50) is an error.
MAX_JUMPS = 128

LOW_BITS = 2**32 - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard in ``[0, num_shards)``, matching the reference algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit number, not {num_shards}"
        )

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        random = _next_random(state["random"])
        scale = lit(float(2**31)) / (shiftrightunsigned(random, 33) + 1)
        next_state = make_state(
            random, state["target"], floor((state["target"] + 1) * scale)
        )
        return when(state["target"] < num_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        error = raise_error("a key is still jumping")
        return (
            when(state["target"] < num_shards, error)
            .otherwise(state["shard"])
            .cast("int")
        )

    zero = lit(0).cast("long")
    iterations = sequence(lit(1), lit(min(num_shards, MAX_JUMPS)))
    return aggregate(
        iterations, make_state(key.cast("long"), zero, zero), jump, extract_shard
    )


def _next_random(value: Column) -> Column:
    """Compute ``value * MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid overflow."""
    factor_high, factor_low = divmod(MULTIPLIER + 2**31, 2**32)
    factor_low -= 2**31
    high = shiftright(value, 32)
    low = value.bitwiseAND(LOW_BITS)
    lower = low * factor_low + 1
    upper = (
        (high * factor_low).bitwiseAND(LOW_BITS)
        + low * factor_high
        + shiftright(lower, 32)
    )
    return shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(LOW_BITS))


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for each value in the ``key`` column, treating null as a regular key.

    The key is cast to string before hashing, so widening its type does not reassign any rows.
    """
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    order_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a seeded hash of the ``order_by`` columns and ``text``, if present, so each
    shard is read in pseudorandom order and rows keep their relative order when shards are added.
    Duplicate rows share a shard but get distinct slots, as do rows with a null key. Any amount of
    skew in ``key``, including nulls, is supported: only rows that match on every hashed column
    must be numbered by a single task. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    tiebreaker = text_tiebreaker(docs)
    order = ShuffledOrder(
        col("shard"), xxhash64(lit(seed), *order_by, tiebreaker), tiebreaker, lit(1)
    )
    return order.with_offset(
        docs.withColumn("shard", shard_for_key(key, num_shards)), "slot"
    )


def find_moved_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard when resharding to ``new_num_shards``.

    The old assignment is in ``shard`` and the new one in ``grown_shard``.
    """
    assignments = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assignments.filter(col("shard") != col("grown_shard"))


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard and part.

    Each ``shard=S/part=P`` partition is sorted by slot and starts at ``P * rows_per_file``, which
    lets multiple tasks write one shard in parallel.
    """
    (
        sharded_docs.withColumn("part", floor(col("slot") / rows_per_file))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path, mode="errorifexists")
    )
