"""Test query plans and execution properties that only matter at scale."""

import random
import re
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from rooftally.operators import history, regional, skew
from rooftally.operators.cleaning import clean_listings
from rooftally.plans import backfill
from rooftally.queries import cleaning, places, quality, reports
from rooftally.runtime import CHECKPOINT_SETTING, materialize
from rooftally.sources.lake import STAGED_ZONE
from rooftally.sources.staged import DAYS_AT_ONCE, read_staged, write_staged_days
from rooftally.sources.tables import read_table
from tests.helpers import DAY_1, DAY_2, assert_same_rows, make_df, plan, setting

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan(df), re.MULTILINE))


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (cleaning.clean_square, "house_id square run_date"),
        (reports.construction_year_stats, "maintenance_year run_date"),
        (reports.buildings_per_decade, "maintenance_year run_date"),
        (reports.top_regions, "region run_date"),
        (reports.region_square_extremes, "square region address run_date"),
        (reports.largest_addresses, "square address"),
    ],
)
def test_query_uses_one_column_pruned_scan_without_udfs_or_joins(
    spark, sample_dir, query, columns
):
    query_plan = plan(query(spark, sample_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", query_plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert not re.search("Python|Arrow|Join|Cartesian", query_plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.top_regions,
        reports.top_localities_per_region,
        reports.largest_houses_per_region,
    ],
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query(spark, sample_dir)))


def test_reconciliation_scans_and_hashes_each_side_once(spark, sample_dir):
    audit = quality.staged_mart_reconciliation(spark, sample_dir)
    assert (count_plan_nodes(audit, "Scan parquet"), plan(audit).count("sha2(")) == (
        2,
        2,
    )


def test_blank_row_filters_are_pushed_down(spark, sample_dir):
    (pushed,) = re.findall(
        "PushedFilters: (.*)", plan(reports.blank_row_count(spark, sample_dir))
    )
    assert "IsNull(house_id)" in pushed and "IsNull(description)" in pushed


def test_year_regex_is_compact(spark, sample_dir):
    query_plan = plan(cleaning.clean_maintenance_year(spark, sample_dir))
    assert ", (?:1[89][0-9][0-9]|20(?:[01][0-9]|2[012345]))," in query_plan


def test_two_day_snapshot_diff_shuffles_once(spark, sample_dir):
    staged = read_table(spark, sample_dir, "staged_listings")
    assert (
        count_plan_nodes(history.snapshot_changes(staged, [DAY_1, DAY_2]), "Exchange")
        == 1
    )


@pytest.mark.parametrize("length", [0, 1, 8, 9, 17])
def test_snapshot_diff_uses_at_most_one_shuffle_and_no_window(spark, length):
    rng = random.Random(length)
    days = [DAY_1 + timedelta(2 * n) for n in range(length)]
    rows = [
        {"run_date": day, "house_id": rng.randrange(9), "population": rng.randrange(3)}
        for day in days * 12
    ]
    max_population = {}
    for row in sorted(rows, key=lambda row: row["population"]):
        max_population[row["run_date"], row["house_id"]] = row["population"]
    expected = []
    for (prev_day, day), house in product(pairwise(days), range(9)):
        before = max_population.get((prev_day, house))
        after = max_population.get((day, house))
        kind = "added" if before is None else "removed" if after is None else "changed"
        if before != after:
            expected.append(
                (day, house, kind, "population" if kind == "changed" else None)
            )

    changes = history.snapshot_changes(make_df(spark, "staged_listings", rows), days)

    assert (
        count_plan_nodes(changes, "Exchange") <= 1
        and count_plan_nodes(changes, "Window") == 0
    )
    assert_same_rows(changes, expected)


def test_materialized_table_supports_partition_pruning(spark):
    raw = make_df(
        spark, "raw_listings", [{"run_date": day} for day in (DAY_1, DAY_2, DAY_2)]
    )
    day_df = materialize(raw, partition_by=["run_date"]).filter(
        col("run_date") == DAY_2
    )
    assert re.search(rf"PartitionFilters: .*= {DAY_2}", plan(day_df))
    assert day_df.columns == raw.columns and day_df.count() == 2


def test_backfill_scan_count_is_independent_of_day_count(spark, lake):
    days = [DAY_1 + timedelta(n) for n in range(5)]
    rows = [{"run_date": day, "house_id": 1} for day in days]
    raw, rows_read = with_read_counter(make_df(spark, "raw_listings", rows))

    assert backfill.run_backfill(lake, raw) == days
    assert rows_read.value == 2 * len(days)
    assert backfill.read_dated_mart(lake).count() == len(days)


def test_long_date_range_is_staged_in_one_pass(spark, lake):
    empty_day, *data_days, excluded_day = (
        DAY_1 + timedelta(n) for n in range(DAYS_AT_ONCE + 2)
    )
    rows = [
        {"run_date": day, "house_id": day.day} for day in (*data_days, excluded_day)
    ]
    listings, rows_read = with_read_counter(make_df(spark, "staged_listings", rows))

    write_staged_days(lake, listings, [empty_day, *data_days])

    assert rows_read.value == len(rows)
    assert lake.days(STAGED_ZONE) == [empty_day, *data_days]
    staged = read_staged(lake).select("run_date", "house_id")
    assert_same_rows(staged, [(day, day.day) for day in data_days])


def test_rollup_counts_distinct_houses_without_expanding_house_ids(spark):
    rng, names = random.Random(5), (None, "a", "b")
    choices = {
        "run_date": (DAY_1, DAY_2),
        "region": names,
        "locality_name": names,
        "house_id": (None, *range(40)),
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(200)
    ]
    ids_by_group = defaultdict(list)
    for day, region, locality, house in (row.values() for row in rows):
        ids_by_group[day, "locality", region, locality].append(house)
        ids_by_group[day, "region", region, None].append(house)
        ids_by_group[day, "all", None, None].append(house)

    totals = regional.housing_stock_totals(make_df(spark, "staged_listings", rows))

    (expand_input,) = re.findall(r"\(\d+\) Expand.*\nInput (.*)", plan(totals))
    assert "house_id" not in expand_input
    expected = [
        (*group, len(ids), len(set(ids) - {None}))
        for group, ids in ids_by_group.items()
    ]
    assert_same_rows(totals.select(totals.columns[:6]), expected)


def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id + 1 AS value")
    with (
        setting(spark, skew.MAX_GROUP_ROWS_SETTING, "1500"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined = skew.lookup(skewed_df, lookup_df, ["key"])
        counts = (
            joined.groupBy(spark_partition_id())
            .agg(F.sum(expr("value - key")))
            .collect()
        )
    partition_sizes = [size for _, size in counts]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 60_000


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    assert materialize(spark.range(3)).count() == 3
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"),
        setting(spark, CHECKPOINT_SETTING, str(tmp_path)),
    ):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


@pytest.mark.parametrize(
    "query", [places.same_building_groups, quality.street_spelling_repairs]
)
def test_results_survive_loss_of_shuffle_output_and_cache(spark, sample_dir, query):
    result = query(spark, sample_dir)
    before = result.collect()
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result.collect(), before)
