import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id

from rooftally.llm.queries import jump_sharding
from rooftally.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.helpers import setting, to_tuples
from tests.llm.corpus import make_edge_case_rows, documents


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_jump_hash_matches_published_algorithm(spark, ansi):
    rng = random.Random(3)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    shard_counts = [1, 2, 24, 1000, 2**31 - 1]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        df = spark.createDataFrame([(key,) for key in keys], "key long")
        actual = to_tuples(
            df.select(*(jump_hash(col("key"), n).alias(str(n)) for n in shard_counts))
        )
    assert actual == [
        tuple(reference_jump_hash(key, n) for n in shard_counts) for key in keys
    ]


def test_appending_shards_moves_only_the_necessary_rows(spark):
    docs = spark.range(24_000).toDF("doc_id")
    moved_counts = Counter(
        row.grown_shard for row in find_moved_rows(docs, 22, 24).collect()
    )
    assert set(moved_counts) == {22, 23}
    assert all(880 < count < 1120 for count in moved_counts.values())


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    sharded_df = assign_shards(docs, 3)
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert [name.lower() for name in sharded_df.columns] == [
        name.lower() for name in docs.columns
    ]
    assert {row["_cell"] for row in rows} == {"other"}
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert assign_shards(docs.limit(0), 3).isEmpty()


def test_skewed_key_is_distributed_across_tasks(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS host"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = assign_shards(docs, 50, key="host").withColumn(
            "task", spark_partition_id()
        )
        rows = rows.collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows if row.host == -1).values()) < 700


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2), str(tmp_path / "out"), 20
    )
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        tables = [
            pq.ParquetFile(path).read()
            for path in sorted(shard_dir.glob("part=*/part-*"))
        ]
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == list(range(len(slots)))
        assert max(map(len, tables)) == 20
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


def test_query_returns_shard_metadata_for_every_document(spark, sample_dir):
    rows = jump_sharding(spark, sample_dir).collect()
    texts = dict(
        to_tuples(pq.read_table(f"{sample_dir}/documents.parquet").select([0, 1]))
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_contiguous_slots(rows)
    for row in rows:
        content, key = texts[row.doc_id].encode(), xxhash.xxh64_intdigest(
            b"%d" % row.doc_id, 42
        )
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 8,
            zlib.crc32(content),
            "key",
        )
        assert (row.shard, row.grown_shard) == tuple(
            reference_jump_hash(key, n) for n in (24, 25)
        )


def test_null_ids_are_distributed_across_tasks(spark):
    docs = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = assign_shards(docs, 4).withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) < 750
    sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
