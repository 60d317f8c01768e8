from contextlib import ExitStack

from pyspark.sql.functions import col, count

from rooftally.llm.documents import document_key, deduplicate_by_key
from tests.helpers import assert_same_rows, plan, setting
from tests.llm.corpus import make_edge_case_rows, documents

# Force shuffle joins and AQE skew handling on inputs of only a few thousand rows.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def count_rows_by_key(docs):
    return docs.groupBy(document_key().alias("key")).agg(count("*").alias("rows"))


def test_keeps_one_row_per_listed_key(spark):
    docs = documents(spark, make_edge_case_rows() + make_edge_case_rows()[10:14])
    deduplicated = deduplicate_by_key(
        docs, count_rows_by_key(docs.filter("NOT doc_id <=> 4"))
    )
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), set(make_edge_case_rows()) - {(4, "one")}
    )


def test_unique_rows_are_not_shuffled(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (2, "a")])
    assert "hashpartitioning" not in plan(
        deduplicate_by_key(docs, count_rows_by_key(docs))
    )


def test_skewed_key_is_split_across_tasks(spark):
    ids = spark.range(0, 400_000, numPartitions=32).selectExpr(
        "if(id < 100, id, NULL) AS doc_id"
    )
    docs = ids.withColumn("text", col("doc_id").cast("string"))
    with ExitStack() as stack:
        for name, value in SHUFFLE_JOIN_CONF.items():
            stack.enter_context(setting(spark, name, value))
        deduplicated = deduplicate_by_key(docs, count_rows_by_key(docs))
        assert len(deduplicated.collect()) == 101
    assert plan(deduplicated, "simple").count("Join(skew=true)") == 2
