"""Detect benchmark contamination in documents, including reordered passages.

Documents and benchmark items are joined on shared word n-grams (seeds). Each candidate pair that
could reach the threshold goes through greedy string tiling (see ``tiling``), and is contaminated if
the tiles cover enough of the item. A size-bounded Bloom filter of the item seeds lets the scan drop
words that cannot be part of any tile, so only document excerpts are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
)

from rooftally.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    merge_spans,
    concat_ranges,
    split_batches,
    to_struct_array,
    make_text_udf,
)
from rooftally.llm.documents import KEY_TYPE, document_key, sanitized_text, exclude_keys
from rooftally.llm.tiling import find_greedy_tiles, karp_rabin
from rooftally.llm.words import tokenize_words
from rooftally.runtime import materialize, materialize_with_metric

# Bloom filter bits per seed, capped at 32 MB in total. A fuller filter only adds false positives.
FILTER_BITS_PER_SEED = 512
MAX_FILTER_BITS = 2**28

# A seed shared by more than this many items is treated as template boilerplate.
TEMPLATE_ITEMS = 8

_TILE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_TILES = "array<struct<item_start: long, doc_start: long, length: long>>"


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return each document-item pair whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters
    and digits, and a tile spans at least ``min_match`` words. Output columns: ``doc_id``,
    ``item_id``, ``coverage``, ``tiles`` (measured in words, longest first) and the document ``key``.

    Items are deduplicated by their words, keeping the smallest id, and documents by id and text.
    Texts that are null, empty or shorter than ``min_match`` words never match.
    """
    return _scan(docs, benchmark, min_match, min_coverage)[1]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Summarize ``find_benchmark_overlaps``, returning one row per row of ``docs``.

    Output columns: ``doc_id``, ``contaminated``, ``n_items``, and the ``coverage``, ``item_id`` and
    ``n_tiles`` of the item with the highest coverage (ties go to the smallest id). The last three
    are 0, null and 0 for clean rows.
    """
    keys, overlaps = _scan(docs, benchmark, min_match, min_coverage)
    sort_key = struct(
        (-col("coverage")).alias("lack"), "item_id", size("tiles").alias("n_tiles")
    )
    summary = overlaps.groupBy("key").agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return keys.join(summary, "key", "left").select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce(-col("best.lack"), lit(0.0)).alias("coverage"),
        "best.item_id",
        coalesce("best.n_tiles", lit(0)).alias("n_tiles"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_overlaps``, leaving the columns unchanged."""
    contaminated_keys = (
        find_benchmark_overlaps(docs, benchmark, **options).select("key").distinct()
    )
    return exclude_keys(docs, materialize(contaminated_keys))


def _scan(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Scan ``docs`` and return the key of every row along with the benchmark overlaps."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    tokenize_udf = make_text_udf(
        partial(_tokenize_items, min_match), "words array<long>, seeds array<long>"
    )
    items, seed_count = materialize_with_metric(
        benchmark.select("item_id", tokenize_udf(sanitized_text()).alias("read"))
        .groupBy("read.words", "read.seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", monotonically_increasing_id()),
        F.sum(size("seeds")),
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, seed_count or 0)
    )
    scanned = materialize(
        docs.select(
            document_key().alias("key"), sanitized_text().alias("text")
        ).mapInArrow(
            partial(_extract_excerpts, bloom, min_match),
            f"key {KEY_TYPE}, seeds array<long>, excerpt array<long>, places array<long>",
        )
    )
    excerpts = scanned.filter(size("seeds") > 0).dropDuplicates(["key"])

    covered_words = aggregate(
        "tiles.length", lit(0).cast("long"), lambda acc, x: acc + x
    )

    @arrow_udf(_TILES)
    def tile_udf(words: pa.Array, excerpt: pa.Array, places: pa.Array) -> pa.Array:
        return _tile_pairs(min_match, words, excerpt, places)

    overlaps = (
        _find_candidate_pairs(excerpts, items, min_match, min_coverage)
        .join(excerpts.drop("seeds"), "key")
        .join(items.drop("seeds"), "item")
        # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter.
        .withColumn(
            "tiles", tile_udf.asNondeterministic()("words", "excerpt", "places")
        )
        .withColumn("coverage", covered_words / size("words"))
        .filter(col("coverage") >= min_coverage)
        .select("key.doc_id", "item_id", "coverage", "tiles", "key")
    )
    return scanned.select("key"), overlaps


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could reach ``min_coverage``.

    Template seeds would cause a many-to-many join explosion. If they cannot reach the threshold for
    an item on their own, they are excluded from the join and assumed to match every document.
    """
    seeds = items.select(
        "item", size("words").alias("size"), posexplode("seeds").alias("at", "seed")
    )
    items_per_seed = seeds.groupBy("seed").agg(count_distinct("item").alias("holders"))
    seeds = materialize(seeds.join(items_per_seed, "seed"))
    is_template = col("holders") > TEMPLATE_ITEMS
    template_coverage = (
        seeds.filter(is_template)
        .withColumn("word", explode(sequence("at", col("at") + min_match - 1)))
        .groupBy("item", "size")
        .agg(count_distinct("word").alias("credit"))
        .filter(col("credit") / col("size") < min_coverage)
    )
    join_seeds = (
        seeds.join(template_coverage, ["item", "size"], "left")
        .filter(col("credit").isNull() | ~is_template)
        .groupBy("seed", "item", "size", coalesce("credit", lit(0)).alias("credit"))
        .agg((count("*") * min_match).alias("reach"))
    )
    return (
        excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
        .join(materialize(join_seeds), "seed")
        .groupBy("key", "item", "size", "credit")
        .agg(F.sum("reach").alias("reach"))
        .filter((col("reach") + col("credit")) / col("size") >= min_coverage)
        .select("key", "item")
    )


def _tokenize_items(min_match: int, texts: pa.Array) -> pa.Array:
    words = tokenize_words(texts)
    tokens = words.hashes()
    seed_counts = np.maximum(np.diff(words.bounds) - min_match + 1, 0)
    seeds = karp_rabin(tokens, min_match)[concat_ranges(words.bounds[:-1], seed_counts)]
    return to_struct_array(
        words=to_list_array(tokens.view(np.int64), words.bounds),
        seeds=to_list_array(seeds.view(np.int64), sizes_to_bounds(seed_counts)),
    )


def _build_bloom_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter that uses the low and high 32 bits of each seed as its two hashes."""
    num_bits = min(
        2 ** (FILTER_BITS_PER_SEED * seed_count + 63).bit_length(), MAX_FILTER_BITS
    )
    bit_index = col("half").bitwiseAND(num_bits - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    nonzero_blocks = (
        items.select(explode("seeds").alias("seed"))
        .select(explode(array("seed", shiftright("seed", 32))).alias("half"))
        .groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_blocks["word"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitset


def _extract_excerpts(
    bloom, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's seeds that pass the Bloom filter, their words and word positions."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        return (
            bloom.value[(hashes >> 6) & (len(bloom.value) - 1)] >> (hashes & 63)
        ) & 1 == 1

    for batch in split_batches(batches):
        words = tokenize_words(batch["text"])
        tokens = words.hashes()
        seeds = karp_rabin(tokens, min_match).view(np.int64)
        starts = np.flatnonzero(is_bit_set(seeds))
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        starts = starts[
            is_bit_set(seeds[starts] >> 32) & (starts + min_match <= text_ends)
        ]
        span_starts, span_ends = merge_spans(starts, starts + min_match)
        places = concat_ranges(span_starts, span_ends - span_starts)
        bounds = np.searchsorted(places, words.bounds)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "seeds": to_list_array(
                    seeds[starts], np.searchsorted(starts, words.bounds)
                ),
                "excerpt": to_list_array(tokens[places].view(np.int64), bounds),
                "places": to_list_array(
                    places - np.repeat(words.bounds[:-1], np.diff(bounds)), bounds
                ),
            }
        )


def _tile_pairs(
    min_match: int, items: pa.Array, excerpts: pa.Array, places: pa.Array
) -> pa.Array:
    tiles_per_pair = []
    for item, excerpt, positions in zip(items, excerpts, places):
        # Insert a 0 sentinel wherever words were dropped, so that no tile spans the gap.
        positions = positions.values.to_numpy()
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_tokens, positions = np.insert(
            excerpt.values.to_numpy(), gaps, 0
        ), np.insert(positions, gaps, -1)
        tiles = find_greedy_tiles(
            item.values.to_numpy().tolist(), doc_tokens.tolist(), min_match
        )
        tiles_per_pair.append(
            [
                (tile.item_start, positions[tile.doc_start], tile.length)
                for tile in tiles
            ]
        )
    return pa.array(tiles_per_pair, pa.list_(_TILE))
