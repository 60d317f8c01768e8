"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012):
fingerprints within Hamming distance d are within d // 2 in at least one of their two halves. Each
half is indexed in a hash table. A fingerprint probes the buckets within a small Hamming radius of
each half, and candidates are verified against the full distance. Fingerprints are deduplicated
first, so exact duplicates add no search cost.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    shiftright,
    struct,
    when,
)

from rooftally.llm.arrays import make_text_udf
from rooftally.llm.documents import document_key, deduplicate_by_key, text_bytes
from rooftally.operators.components import connected_components
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize, materialize_with_metric

HASH_SEED = 42
SEGMENT_BITS = 32

# Shingles per batch, small enough for the per-bit counts to fit in uint16.
SHINGLE_BATCH_SIZE = 2**15


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of its shingle hashes.

    Text is ASCII-lowercased and split on whitespace. Shingles are word n-grams joined with a single
    space and hashed with XXH64; every occurrence counts. Text with fewer than ``shingle_words``
    words forms one shingle, and text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(
        text_bytes()
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted_words = [
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            batch = hashes[start : start + SHINGLE_BATCH_SIZE]
            bit_votes[row] += (
                np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
        bit_votes[row] -= len(hashes) // 2
    return pa.array(np.packbits(bit_votes > 0).view("<i8"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id, null only if all ids are null) and ``leader`` (the key of the group's canonical
    document). Null and empty texts have fingerprint 0 and are matched like any other text.
    ``max_bucket`` does not affect the result; see ``find_close_pairs``.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    edges = find_close_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, max_bucket
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = components.join(distinct_fingerprints, "fingerprint").groupBy("component")
    component_leaders = lookup(
        components, grouped.agg(F.min("first").alias("best")), ["component"]
    )
    # Most documents are singletons and their own leader, so omit them from the lookup table.
    leaders = materialize(
        distinct_fingerprints.join(component_leaders, "fingerprint", "left")
        .filter("rows > 1 OR best IS NOT NULL")
        .select("fingerprint", coalesce("best", "first")["key"].alias("leader"))
    )
    return (
        lookup(fingerprints, leaders, ["fingerprint"], "left")
        .withColumn("leader", coalesce("leader", "key"))
        .select(
            "key.doc_id",
            "fingerprint",
            col("leader.doc_id").alias("component_id"),
            "leader",
        )
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(docs, **options)
    min_id_rows = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    leaders = min_id_rows.groupBy(col("leader").alias("key")).agg(
        F.count("*").alias("rows")
    )
    return deduplicate_by_key(docs, leaders)


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 64
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct fingerprints within ``max_distance``.

    Hot buckets, with more than ``max_bucket`` members, are excluded from the index. Their members
    still probe the small buckets, and are matched to each other through Hamming balls around the
    full fingerprint. This keeps the cost linear no matter how many fingerprints share a half.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    # Pigeonhole principle: a matching pair must be within the radius for at least one half.
    radii = [max_distance // 2, max_distance - max_distance // 2 - 1]
    fingerprint = col("fingerprint")
    segments = [
        shiftright(fingerprint, SEGMENT_BITS * segment_id).bitwiseAND(
            2**SEGMENT_BITS - 1
        )
        + (segment_id << SEGMENT_BITS)
        for segment_id, radius in enumerate(radii)
        if radius >= 0
    ]
    entries = fingerprints.select(
        fingerprint, explode(array(*segments)).alias("bucket")
    )
    hot_buckets, has_hot_buckets = materialize_with_metric(
        entries.groupBy("bucket").count().filter(col("count") > max_bucket),
        F.count("*") > 0,
    )
    entries = entries.join(hot_buckets, "bucket", "left")
    is_hot = col("count").isNotNull()
    # Materialize: Spark cannot split a skewed join that reads directly from an aggregation.
    bucket_index = materialize(
        entries.filter(~is_hot)
        .groupBy("bucket")
        .agg(collect_list(fingerprint).alias("all"))
    )

    low_masks, high_masks = (
        _hamming_ball_masks(SEGMENT_BITS, max(radius, 0)) for radius in radii
    )
    masks = when(col("bucket") < 2**SEGMENT_BITS, low_masks).otherwise(high_masks)
    probe_bucket = col("bucket").bitwiseXOR(col("flips"))
    probes = (
        entries.withColumn("flips", explode(masks))
        # A pair of small buckets only needs to be probed in one direction.
        .filter(is_hot | (probe_bucket <= col("bucket"))).select(
            fingerprint, probe_bucket.alias("bucket")
        )
    )
    matches = F.filter(
        "all",
        lambda other: bit_count(other.bitwiseXOR(fingerprint)).between(1, max_distance),
    )
    edges = probes.join(bucket_index, "bucket").select(
        fingerprint.alias("node"), explode(matches).alias("other")
    )
    if not has_hot_buckets:
        return edges
    hot_bucket_members = entries.filter(is_hot).select(fingerprint).distinct()
    return edges.unionByName(_link_by_midpoints(hot_bucket_members, max_distance))


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group fingerprints by Hamming midpoint and link each group to one representative.

    The representative lies within the inner radius, so it is within ``max_distance`` of the rest.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    fingerprint = col("fingerprint")
    return (
        fingerprints.withColumn("flips", explode(_hamming_ball_masks(64, outer_radius)))
        .groupBy(fingerprint.bitwiseXOR(col("flips")))
        .agg(
            F.min(when(bit_count("flips") <= inner_radius, fingerprint)).alias("node"),
            collect_list(fingerprint).alias("around"),
        )
        .select("node", explode("around").alias("other"))
        .filter("node != other")
    )


def _hamming_ball_masks(num_bits: int, radius: int) -> Column:
    """Return all bitmasks of width ``num_bits`` with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in set_bits)
        for count in range(radius + 1)
        for set_bits in combinations(range(num_bits), count)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))
