"""Line-level deduplication across documents using a sharded minimal perfect hash.

Lines are counted by their 128-bit hashes. Each shard of the distinct hashes gets a minimal perfect
hash, whose slots index three compact arrays: a 64-bit fingerprint, the document count, and the
owner (the document that keeps the line). Documents probe these arrays, avoiding a join on lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rooftally.llm.arrays import split_batches, to_struct_array, make_text_udf
from rooftally.llm.documents import (
    KEY_TYPE,
    document_key,
    unique_column_name,
    select_key_and_bytes,
    text_bytes,
    with_struct_fields,
)
from rooftally.llm.perfect_hash import PerfectHash
from rooftally.runtime import materialize, materialize_with_metric

# Replaces a null doc_id, so that document owns a line only if no other document contains it.
NULL_ID_SENTINEL = -(2**63)

# The arrays stored in each shard and their NumPy dtypes.
_ARRAY_DTYPES = {
    "level_bits": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
_REWRITTEN_SCHEMA = "text binary, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """A materialized table with one row per shard, plus the metadata needed to probe it."""

    table: DataFrame
    shards: int
    min_chars: int
    size_bytes: int
    corpus_lines: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int, keys_per_shard: int = 250_000
    ) -> LineIndex:
        """Index the distinct line keys of at least ``min_chars`` code points.

        All such keys are counted, but those found in only one document can never be dropped and
        are not stored. Probing for one fails the fingerprint check.
        """
        line_counts = (
            docs.select(
                _doc_id_or_sentinel().alias("doc_id"), text_bytes().alias("text")
            )
            .mapInArrow(
                partial(_extract_line_keys, min_chars),
                "high long, low long, doc_id long",
            )
            .groupBy("high", "low")
            .agg(count("*").alias("count"), F.max("doc_id").alias("owner"))
        )
        observation = Observation()
        line_counts, num_repeated_keys = materialize_with_metric(
            line_counts.observe(observation, F.sum("count").alias("lines")).filter(
                "count > 1"
            ),
            count("*"),
        )
        num_shards = max(math.ceil(num_repeated_keys / keys_per_shard), 1)
        schema = ", ".join(
            ["shard long, hits long", *(f"{name} binary" for name in _ARRAY_DTYPES)]
        )
        table, size_bytes = materialize_with_metric(
            line_counts.groupBy(pmod("high", lit(num_shards))).applyInArrow(
                _build_shard, schema
            ),
            F.sum(sum(length(name).cast("long") for name in _ARRAY_DTYPES)),
        )
        return cls(
            table, num_shards, min_chars, size_bytes or 0, observation.get["lines"] or 0
        )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = 64 * 2**20,
    probes_per_task: int = 1_000_000,
) -> DataFrame:
    """Drop repeated lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with surrounding whitespace stripped
    and A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` rows, its lines are dropped from all of those rows except the ones with the largest
    ``doc_id``; null ids rank lowest. A null or empty text counts as one empty line and is returned
    as an empty string.

    A prebuilt ``index`` of the same documents works for any ``min_docs`` and overrides
    ``min_chars``. An index of at most ``max_broadcast_bytes`` is broadcast, so no text is shuffled.
    Otherwise the probes are shuffled to the index shards. Both strategies give the same result.
    """
    index = index or LineIndex.build(docs, min_chars)
    if index.size_bytes <= max_broadcast_bytes:
        shards = {row["shard"]: row for row in index.table.toArrow().to_pylist()}
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)
        line_filter = _BroadcastLineFilter(
            broadcast_shards, index.shards, index.min_chars, min_docs
        )
        rewritten = with_struct_fields(
            docs,
            make_text_udf(line_filter, _REWRITTEN_SCHEMA)(
                text_bytes(), _doc_id_or_sentinel()
            ),
        )
    else:
        key_col = unique_column_name(docs, "key")
        lines_col = unique_column_name(docs, "lines")
        dropped_lines = _probe_partitioned_index(
            docs, index, min_docs, probes_per_task
        ).toDF(key_col, lines_col)
        rewrite_expr = make_text_udf(_drop_listed_lines, _REWRITTEN_SCHEMA)(
            text_bytes(), col(lines_col)
        )
        joined = docs.join(dropped_lines, document_key() == col(key_col), "left")
        rewritten = with_struct_fields(joined, rewrite_expr).drop(key_col, lines_col)
    return rewritten.withColumn("text", col("text").cast("string"))


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


class _Lines:
    """A batch of texts, with the row, line number and key hash of each long enough line."""

    def __init__(self, texts: pa.Array, min_chars: int):
        self.texts = texts.to_pylist()
        positions, digests = [], []
        for row, text in enumerate(self.texts):
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if (
                    len(key if key.isascii() else key.decode(errors="replace"))
                    >= min_chars
                ):
                    positions.append((row, line_number))
                    digests.append(xxhash.xxh3_128_digest(key))
        self.rows, self.numbers = np.array(positions, np.int64).reshape(-1, 2).T
        self.keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)

    def key_columns(self) -> dict[str, np.ndarray]:
        return dict(zip(("high", "low"), self.keys.view("<i8").T))


class _Shard:
    """One row of the index, deserialized for probing."""

    def __init__(self, row: Mapping[str, bytes]):
        self.arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self.hash = PerfectHash(self.arrays["level_bits"], self.arrays["words"])

    def drops(self, keys: np.ndarray, doc_ids: np.ndarray, min_docs: int) -> np.ndarray:
        slots = self.hash.slots(keys)
        return (
            (self.arrays["fingerprints"][slots] == keys[:, 1])
            & (self.arrays["counts"][slots] >= min_docs)
            & (self.arrays["owners"][slots] != doc_ids)
        )


def _keys_to_numpy(table: pa.Table) -> np.ndarray:
    return np.stack([table["high"].to_numpy(), table["low"].to_numpy()], axis=1).view(
        np.uint64
    )


def _extract_line_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield line keys with their ``doc_id``, deduplicated within each document."""
    for batch in split_batches(batches):
        lines = _Lines(batch["text"], min_chars)
        line_keys = pa.table({**lines.key_columns(), "row": lines.rows})
        distinct_keys = line_keys.group_by(
            line_keys.column_names, use_threads=False
        ).aggregate([])
        doc_ids = batch["doc_id"].take(distinct_keys["row"])
        yield from distinct_keys.select(["high", "low"]).append_column(
            "doc_id", doc_ids
        ).to_batches()


def _build_shard(shard: tuple[pa.Scalar, ...], line_counts: pa.Table) -> pa.Table:
    keys = _keys_to_numpy(line_counts)
    counts = line_counts["count"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "level_bits": perfect_hash.level_bits,
        "words": perfect_hash.words,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(counts, 2**32 - 1)[slot_order],
        "owners": line_counts["owner"].to_numpy()[slot_order],
    }
    serialized = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.Table.from_pylist(
        [{"shard": shard[0].as_py(), "hits": int(counts.sum()), **serialized}]
    )


class _BroadcastLineFilter:
    """Drops repeated lines using a broadcast index, deserializing each shard once per task."""

    def __init__(self, rows, num_shards: int, min_chars: int, min_docs: int):
        self.rows = rows
        self.shards = num_shards
        self.min_chars = min_chars
        self.min_docs = min_docs
        self.opened: dict[int, _Shard] | None = None

    def __call__(self, texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        if self.opened is None:
            self.opened = {
                shard_id: _Shard(row) for shard_id, row in self.rows.value.items()
            }
        lines = _Lines(texts, self.min_chars)
        line_shard_ids = lines.key_columns()["high"] % self.shards
        line_doc_ids = doc_ids.to_numpy()[lines.rows]
        dropped_lines = [[] for _ in lines.texts]
        for shard_id, shard in self.opened.items():
            indices = np.flatnonzero(line_shard_ids == shard_id)
            indices = indices[
                shard.drops(lines.keys[indices], line_doc_ids[indices], self.min_docs)
            ]
            for row, line_number in zip(
                lines.rows[indices].tolist(), lines.numbers[indices].tolist()
            ):
                dropped_lines[row].append(line_number)
        return _rewrite_texts(lines.texts, dropped_lines)


def _drop_listed_lines(texts: pa.Array, dropped_lines: pa.Array) -> pa.Array:
    return _rewrite_texts(
        texts.to_pylist(),
        [line_numbers or [] for line_numbers in dropped_lines.to_pylist()],
    )


def _rewrite_texts(texts: list[bytes], dropped_lines: list[list[int]]) -> pa.Array:
    def drop_lines(text: bytes, line_numbers: set[int]) -> bytes:
        return b"\n".join(
            line for n, line in enumerate(text.split(b"\n")) if n not in line_numbers
        )

    rewritten = [
        drop_lines(text, set(lines)) if lines else text
        for text, lines in zip(texts, dropped_lines)
    ]
    return to_struct_array(
        text=pa.array(rewritten, pa.binary()),
        n_lines=np.array([text.count(b"\n") + 1 for text in texts], np.int64),
        n_dropped=np.array(list(map(len, dropped_lines)), np.int64),
    )


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_docs: int, probes_per_task: int
) -> DataFrame:
    """Return the line numbers to drop for each document ``key``.

    Each shard is replicated once per ``probes_per_task`` expected probes, and probes are salted by
    document key across the replicas, so a line that occurs in most documents does not cause skew.
    """
    expected_probes = col("hits") + index.corpus_lines / index.shards
    shards = index.table.withColumn("copies", ceil(expected_probes / probes_per_task))
    probes = (
        select_key_and_bytes(docs)
        .mapInArrow(
            partial(_extract_probes, index.min_chars),
            f"high long, low long, line long, key {KEY_TYPE}",
        )
        .withColumn("shard", pmod("high", lit(index.shards)))
        .join(materialize(shards.select("shard", "copies")), "shard")
        .withColumn("copy", pmod(xxhash64("key"), col("copies")))
    )
    replicas = shards.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        doc_ids = (
            probe_table.flatten()["key.doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        )
        drop_mask = _Shard(shard_table.to_pylist()[0]).drops(
            _keys_to_numpy(probe_table), doc_ids, min_docs
        )
        return probe_table.select(["key", "line"]).filter(drop_mask)

    return (
        probes.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, f"key {KEY_TYPE}, line long")
        .groupBy("key")
        .agg(collect_set("line"))
    )


def _extract_probes(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = _Lines(batch["text"], min_chars)
        doc_keys = batch["key"].take(lines.rows)
        yield pa.record_batch(
            {**lines.key_columns(), "line": lines.numbers, "key": doc_keys}
        )
