"""Test reads, writes and configuration of the JDBC-backed mart."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from rooftally.runtime import make_unique_name
from rooftally.sources.database import DatabaseMart
from tests.helpers import assert_same_rows, make_df, setting

ROWS = [
    {"house_id": 0, "region": "", "address": " a\n", "square": 1e-300},
    {"house_id": 4294967295, "population": 65535, "description": "дом 🏠" * 20_000},
    *({"house_id": house_id, "square": 61.5} for house_id in range(1, 40_000, 400)),
]


@pytest.fixture(scope="module")
def database_url(spark):
    return DatabaseMart.embedded(spark, "unused").url


@pytest.fixture
def database(spark, database_url):
    return DatabaseMart(spark, database_url, make_unique_name("mart"), connections=4)


def test_append_is_atomic(spark, database):
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.append(make_df(spark, "mart_listings", [*ROWS, {"house_id": None}]))
    assert database.read().isEmpty()


def test_append_does_not_duplicate_rows_on_task_retry(spark, database, monkeypatch):
    original_write = DatabaseMart._write
    retried_tables = []

    def write_with_one_retry(self, df, table, mode):
        original_write(self, df, table, mode)
        if mode == "append" and not retried_tables:
            retried_tables.append(table)
            original_write(self, make_df(spark, "mart_listings", ROWS[:3]), table, mode)

    monkeypatch.setattr(DatabaseMart, "_write", write_with_one_retry)
    database.append(make_df(spark, "mart_listings", ROWS))
    assert retried_tables
    assert database.read().count() == len(ROWS)


def test_append_fails_if_database_replaces_nulls_with_defaults(
    spark, database, monkeypatch
):
    original_write = DatabaseMart._write

    def write_defaults(self, df, table, mode):
        original_write(
            self, df.fillna(0, ["population"]) if mode == "append" else df, table, mode
        )

    monkeypatch.setattr(DatabaseMart, "_write", write_defaults)
    with pytest.raises(RuntimeError, match="but found"):
        database.append(make_df(spark, "mart_listings", ROWS))
    assert database.read().isEmpty()


def test_append_supports_clone_statement_for_staging_table(spark, database):
    clone_sql = "CREATE TABLE {copy} AS SELECT * FROM {table} WITH NO DATA"
    df = make_df(spark, "mart_listings", ROWS)
    replace(database, clone_statement=clone_sql).append(df)
    assert_same_rows(database.read(), df)


def test_read_partitions_are_balanced_with_skewed_ids(spark, database):
    database.append(make_df(spark, "mart_listings", ROWS))
    partitions = database.read().groupBy(spark_partition_id()).count().collect()
    assert len(partitions) == 4
    assert max(partition["count"] for partition in partitions) < len(ROWS) / 3


def test_connection_uses_session_config_and_repr_hides_password(spark, database_url):
    assert DatabaseMart.from_settings(spark, "mart") is None
    # Dummy password used only in this test.
    with setting(spark, "spark.rooftally.jdbc.password", "made-up"):
        with setting(spark, "spark.rooftally.jdbc.url", database_url):
            mart = DatabaseMart.from_settings(spark, "mart")
    assert (mart.url, mart.options) == (database_url, {"password": "made-up"})
    assert "made-up" not in repr(mart)
