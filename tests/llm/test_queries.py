"""Compare corpus queries with SQL or brute-force references and check their physical plans."""

import hashlib
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftally.llm import queries, queries_sql
from rooftally.llm.documents import KEY_TYPE, deduplicate_by_key
from rooftally.llm.mixing import mix_sources
from tests.helpers import assert_same_rows, plan, setting, to_tuples
from tests.llm.corpus import make_edge_case_rows
from tests.llm.test_repeats import reference_result


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    texts = [text for _, text in make_edge_case_rows()]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tables_dir / "documents.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["line_dedup", "substring_dedup", "exact_dedup"])
def test_query_matches_reference_sql(request, spark, name, tables):
    tables_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, tables_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_suffix_array_digests_match_retained_bytes(spark, odd_dir):
    rows = to_tuples(pq.read_table(f"{odd_dir}/documents.parquet"))
    expected = [
        (*counts, len(spans), hashlib.sha256(bytes(retained_bytes)).hexdigest())
        for *counts, spans, retained_bytes in reference_result(rows, bytes, 400)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, odd_dir), expected)


@pytest.mark.parametrize("query", [queries.source_mixture, queries.jump_sharding])
def test_mixing_and_sharding_stay_in_the_jvm(spark, sample_dir, query):
    query_plan = plan(query(spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|SinglePartition", query_plan
    )


def test_mixture_sampling_does_not_shuffle_text(spark, sample_dir):
    mixture = mix_sources(
        queries.read_corpus_table(spark, sample_dir), queries.TRAINING_MIX
    )
    assert "partitioning" not in plan(mixture, "simple")


def test_small_line_index_lookup_does_not_shuffle(spark, sample_dir):
    query_plan = plan(queries.line_dedup(spark, sample_dir), "simple")
    assert "Exchange" not in query_plan
    assert query_plan.count("ArrowEvalPython") == 1


def test_deduplicate_by_key_shuffles_text_once(spark, odd_dir):
    keys = spark.createDataFrame([((1, 2), 1)], f"key {KEY_TYPE}, rows long")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        query_plan = plan(
            deduplicate_by_key(queries.read_corpus_table(spark, odd_dir), keys),
            "simple",
        )
    assert query_plan.count("Exchange") == 2


def test_substring_dedup_shuffles_text_once(spark, odd_dir):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        query_plan = plan(queries.substring_dedup(spark, odd_dir), "simple")
    assert len(re.findall("FileScan.*text:string", query_plan)) == 1


@pytest.mark.parametrize("query", [queries.suffix_array_dedup, queries.exact_dedup])
def test_results_are_unchanged_after_executor_shuffle_output_loss(
    spark, odd_dir, query
):
    result = query(spark, odd_dir)
    expected = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), expected)
