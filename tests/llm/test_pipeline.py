from collections import Counter

import pytest

import corpus_pipeline
from rooftally.llm.decontamination import flag_contamination
from rooftally.llm.queries import read_corpus_table
from rooftally.runtime import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_simhash import reference_groups


def run_stages_separately(spark, docs, tables_dir: str) -> list:
    tables = [docs]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], tables_dir)))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])
    return tables


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    tables = run_stages_separately(
        spark, read_corpus_table(spark, sample_dir), sample_dir
    )
    docs, non_toxic, deduplicated, decontaminated, mixed, sharded = tables

    labels = read_corpus_table(spark, sample_dir, "labels")
    toxic_ids = ids(labels.filter("toxic = 1"))
    clean_ids = ids(labels.filter("toxic = 0"))
    dropped_ids = ids(docs) - ids(non_toxic)
    assert len(dropped_ids & toxic_ids) >= 0.8 * len(toxic_ids)
    assert len(dropped_ids & clean_ids) <= 0.01 * len(clean_ids)

    groups = reference_groups(non_toxic.select("doc_id", "text").collect())
    assert ids(deduplicated) == Counter({keep_id for *_, keep_id in groups})

    flags = flag_contamination(
        deduplicated, read_corpus_table(spark, sample_dir, "benchmark")
    )
    assert (
        ids(deduplicated) > ids(decontaminated) == ids(flags.filter("NOT contaminated"))
    )

    assert set(ids(mixed)) < set(ids(decontaminated))
    assert set(ids(mixed).values()) == {1, 2}
    assert mixed.subtract(docs).isEmpty()

    assert_same_rows(sharded.drop("shard", "slot"), mixed)
    assert_contiguous_slots(sharded.collect())

    corpus_pipeline.main(["--tables", sample_dir, "--output", f"{tmp_path}/shards"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded.columns), sharded
    )


@pytest.mark.parametrize(
    "rows", [[], [(*row, None, None) for row in make_edge_case_rows()]]
)
def test_all_stages_handle_empty_and_edge_case_tables(spark, sample_dir, rows):
    *_, sharded = run_stages_separately(spark, documents(spark, rows), sample_dir)
    output_rows = sharded.collect()
    groups = reference_groups([row[:2] for row in rows])
    keep_ids = {keep_id for _, fingerprint, keep_id in groups if fingerprint}
    assert bool(output_rows) == bool(rows)
    assert {row.doc_id for row in output_rows} <= keep_ids
    assert all(row[:4] in rows and row.epoch == "other" for row in output_rows)
    assert_contiguous_slots(output_rows)
