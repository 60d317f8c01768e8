"""Distributed detection and removal of duplicate text windows.

A window is a fixed number of tokens (bytes or words). Its seed is its minimizer, the smallest hash
of the shorter k-grams it contains, so identical windows have the same seed at any position.
Adjacent windows usually share a seed and are grouped into a contiguous piece of the text.

1. Count the seeds in one scan. Pieces with a unique seed contain no duplicates and are skipped.
2. Shuffle the remaining pieces by seed into blocks. This co-locates all occurrences of a window,
   so a ``RepeatFinder`` can detect duplicates by comparing contents within a single block.
3. Join the duplicate spans back to their documents and remove them.

Hot seeds, which have too many pieces for one block, are handled separately: their distinct pieces
are exploded into windows and counted with a Spark aggregation. Neither path samples or caps data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lead,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from rooftally.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    merge_spans,
    sizes_to_part_ids,
    concat_ranges,
    split_batches,
    is_run_start,
    to_struct_array,
    unflatten,
)
from rooftally.llm.documents import KEY_TYPE, select_key_and_bytes
from rooftally.llm.minimizers import split_into_pieces
from rooftally.llm.words import ByteTokens, WordTokens
from rooftally.runtime import materialize, materialize_with_metric

# Target block size in bytes. Blocks are only split at seed boundaries, so they can be larger.
BLOCK_BYTES = 2**19

_PIECES_SCHEMA = f"seed long, key {KEY_TYPE}, start long, windows long, text binary"
_SPANS_SCHEMA = f"key {KEY_TYPE}, start long, end long"


class Block(NamedTuple):
    """Distinct pieces concatenated as positive integers, each followed by a unique separator."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


# Takes a block and a window length. Returns the start and end offsets of spans whose union covers
# exactly the windows that occur more than once in the block.
RepeatFinder = Callable[[Block, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RepeatRemover:
    """Removes all occurrences of duplicate windows. ``max_pieces`` does not affect the result."""

    units: type[ByteTokens] | type[WordTokens]
    window: int
    search: RepeatFinder
    max_pieces: int

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window needs at least one unit")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from each document.

        Returns ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes
        for each input row. Both joins against the texts use the same join key and columns, so
        Spark shuffles the texts only once.
        """
        texts = select_key_and_bytes(docs)
        duplicate_seeds, has_hot_seeds = self._shared_seeds(texts)
        candidates = texts.join(duplicate_seeds, "key")

        def extract_pieces(seeds_col: str) -> DataFrame:
            selected = candidates.select("key", "text", col(seeds_col).alias("seeds"))
            return selected.filter(size("seeds") > 0).mapInArrow(
                self._extract, _PIECES_SCHEMA
            )

        spans = (
            extract_pieces("seeds")
            .drop("windows")
            .repartition("seed")
            .sortWithinPartitions("seed")
            .mapInArrow(self._search_blocks, _SPANS_SCHEMA)
        )
        if has_hot_seeds:
            spans = spans.unionByName(
                self._count_windows(extract_pieces("crowded_seeds"))
            )
        doc_spans = spans.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        return texts.join(doc_spans, "key", "left").mapInArrow(
            self._cut_out,
            "doc_id long, n_units long, n_removed long, "
            "spans array<struct<start: long, end: long>>, kept binary",
        )

    def _shared_seeds(self, texts: DataFrame) -> tuple[DataFrame, bool]:
        """Return the duplicate seeds for each ``key``, and whether any seed is hot.

        Hot seeds are listed in ``crowded_seeds`` and the rest in ``seeds``.
        """
        doc_seeds = materialize(
            texts.mapInArrow(self._list_seeds, f"key {KEY_TYPE}, seeds array<long>")
        )
        seeds = doc_seeds.select("key", explode("seeds").alias("seed"))
        # Materialize: Spark cannot split a skewed join that reads directly from an aggregation.
        counts = materialize(seeds.groupBy("seed").count().filter("count > 1"))
        is_hot = col("count") > self.max_pieces
        return materialize_with_metric(
            seeds.join(counts, "seed")
            .groupBy("key")
            .agg(
                collect_set(when(~is_hot, col("seed"))).alias("seeds"),
                collect_set(when(is_hot, col("seed"))).alias("crowded_seeds"),
            ),
            count_if(size("crowded_seeds") > 0) > 0,
        )

    def _list_seeds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each piece's seed, twice if a window may repeat within the piece itself."""
        for batch in split_batches(batches):
            tokens = self.units(batch["text"])
            pieces = split_into_pieces(tokens.hashes(), tokens.bounds, self.window)
            piece_ids = sizes_to_part_ids(1 + pieces.recurs)
            bounds = np.searchsorted(pieces.rows[piece_ids], np.arange(len(batch) + 1))
            seeds = to_list_array(pieces.seeds[piece_ids], bounds)
            yield pa.record_batch({"key": batch["key"], "seeds": seeds})

    def _extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the pieces matching ``seeds``, each with its token offset in the document."""
        for batch in split_batches(batches):
            tokens = self.units(batch["text"])
            pieces = split_into_pieces(tokens.hashes(), tokens.bounds, self.window)
            mask = np.isin(pieces.seeds, batch["seeds"].flatten().to_numpy())
            rows = pieces.rows[mask]
            starts = pieces.starts[mask]
            ends = pieces.ends[mask]
            data = tokens.data.tobytes()
            ranges = zip(
                tokens.byte_at(rows, starts).tolist(),
                tokens.byte_at(rows, ends).tolist(),
            )
            yield pa.record_batch(
                {
                    "seed": pieces.seeds[mask],
                    "key": batch["key"].take(rows),
                    "start": starts - tokens.bounds[rows],
                    "windows": ends - starts - self.window + 1,
                    "text": pa.array(
                        [data[start:end] for start, end in ranges], pa.binary()
                    ),
                }
            )

    def _search_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pieces in _rebatch_by_seed(batches):
            encoded = pieces["text"].dictionary_encode()
            text_ids = encoded.indices.to_numpy()
            seeds = pieces["seed"].to_numpy()
            span_text_ids, starts, ends = self._search(
                encoded.dictionary, text_ids, seeds
            )
            bounds = np.searchsorted(
                span_text_ids, np.arange(len(encoded.dictionary) + 1)
            )
            counts = np.diff(bounds)[text_ids]
            piece_ids = sizes_to_part_ids(counts)
            span_ids = concat_ranges(bounds[text_ids], counts)
            offsets = pieces["start"].to_numpy()[piece_ids]
            keys = pieces["key"].take(piece_ids)
            starts = offsets + starts[span_ids]
            ends = offsets + ends[span_ids]
            yield pa.record_batch({"key": keys, "start": starts, "end": ends})

    def _search(
        self, distinct_texts: pa.Array, text_ids: np.ndarray, seeds: np.ndarray
    ):
        """Return the text ids, starts and ends of the duplicate spans in the distinct pieces.

        A piece with exact duplicates is one full-length span. It is added to the block once, and
        only if a unique piece with the same seed needs to be compared against it.
        """
        is_duplicate = np.bincount(text_ids) > 1
        needs_search = np.zeros(len(distinct_texts), bool)
        needs_search[text_ids] = np.isin(seeds, seeds[~is_duplicate[text_ids]])
        search_ids = np.flatnonzero(needs_search)
        duplicate_ids = np.flatnonzero(is_duplicate)

        block = _concatenate(self.units(distinct_texts.take(search_ids)))
        starts, ends = merge_spans(*self.search(block, self.window))
        piece_ids = np.searchsorted(block.starts, starts, "right") - 1
        offsets = block.starts[piece_ids]
        matches = np.stack([search_ids[piece_ids], starts - offsets, ends - offsets])
        sizes = np.diff(self.units(distinct_texts.take(duplicate_ids)).bounds)
        spans = np.hstack(
            [
                matches[:, ~is_duplicate[matches[0]]],
                [duplicate_ids, 0 * duplicate_ids, sizes],
            ]
        )
        return spans[:, np.argsort(spans[0])]

    def _count_windows(self, pieces: DataFrame) -> DataFrame:
        """Find the duplicate spans in hot-seed pieces as the complement of their unique windows.

        A unique window has a single location, which can be carried through the aggregations. This
        avoids a join, and frequent values are combined map-side before the shuffle.
        """
        location_cols = ["doc_id", "text_hash", "start"]
        unique_windows = (
            pieces.select("key.*", "start", "text")
            .groupBy("text")
            .agg(count("*").alias("count"), *(first(c).alias(c) for c in location_cols))
            .mapInArrow(
                self._list_windows,
                "count long, doc_id long, text_hash long, start long, digests array<binary>",
            )
            .select(
                "count", *location_cols, posexplode("digests").alias("offset", "digest")
            )
            .groupBy("digest")
            .agg(
                F.sum("count").alias("count"),
                *(first(c).alias(c) for c in (*location_cols, "offset")),
            )
            .filter("count = 1")
            .select(*location_cols, "offset")
        )
        # Runs of duplicate windows are the gaps between unique windows and the piece boundaries.
        sentinels = explode(array(lit(-1), "windows")).alias("offset")
        next_offset = lead("offset").over(
            Window.partitionBy(*location_cols).orderBy("offset")
        )
        return (
            unique_windows.unionByName(pieces.select("key.*", "start", sentinels))
            .withColumn("after", next_offset)
            .filter("after > offset + 1")
            .select(
                struct("doc_id", "text_hash").alias("key"),
                (col("start") + col("offset") + 1).alias("start"),
                (col("start") + col("after") - 1 + self.window).alias("end"),
            )
        )

    def _list_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=BLOCK_BYTES):
            tokens = self.units(batch["text"])
            token_hashes = memoryview(tokens.hashes())
            counts = np.diff(tokens.bounds) - self.window + 1
            digests = [
                xxhash.xxh3_128_digest(token_hashes[start : start + self.window])
                for start in concat_ranges(tokens.bounds[:-1], counts).tolist()
            ]
            digests = to_list_array(
                pa.array(digests, pa.binary()), sizes_to_bounds(counts)
            )
            yield batch.drop_columns("text").append_column("digests", digests)

    def _cut_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = self.units(batch["text"])
            flat_spans = batch["spans"].flatten()
            rows = sizes_to_part_ids(
                pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
            )
            # Leave a one-token gap between rows so that spans from adjacent rows are not merged.
            offsets = tokens.bounds + np.arange(len(tokens.bounds))
            starts, ends = merge_spans(
                *(
                    offsets[rows] + flat_spans.field(name).to_numpy()
                    for name in ("start", "end")
                )
            )
            bounds = np.searchsorted(starts, offsets)
            rows = sizes_to_part_ids(np.diff(bounds))
            byte_starts = tokens.byte_at(rows, starts - rows)
            byte_ends = tokens.byte_at(rows, ends - rows)
            split_points = np.stack([byte_starts, byte_ends], 1).ravel()
            run_lengths = np.diff(split_points, prepend=0, append=len(tokens.data))
            keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            spans = to_struct_array(
                start=starts - offsets[rows], end=ends - offsets[rows]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "n_units": np.diff(tokens.bounds),
                    "n_removed": np.diff(sizes_to_bounds(ends - starts)[bounds]),
                    "spans": to_list_array(spans, bounds),
                    "kept": unflatten(
                        tokens.data[keep_mask],
                        tokens.byte_bounds
                        - sizes_to_bounds(byte_ends - byte_starts)[bounds],
                    ),
                }
            )


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces so that no seed is split across batches. Input must be sorted by seed."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches, size=BLOCK_BYTES):
        seeds = batch["seed"].to_numpy()
        last_seed_start = int(np.flatnonzero(is_run_start(seeds))[-1])
        if last_seed_start or (pending and pending[-1]["seed"][-1].as_py() != seeds[0]):
            yield pa.concat_batches([*pending, batch[:last_seed_start]])
            pending = []
        pending.append(batch[last_seed_start:])
    if pending:
        yield pa.concat_batches(pending)


def _concatenate(pieces: ByteTokens | WordTokens) -> Block:
    num_pieces = len(pieces.bounds) - 1
    separators = np.arange(num_pieces)
    text = (
        np.insert(
            pieces.codes().astype(np.int64) + num_pieces, pieces.bounds[1:], separators
        )
        + 1
    )
    return Block(text, pieces.bounds[:-1] + separators, pieces.bounds[1:] + separators)
