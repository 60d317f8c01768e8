"""Test that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, length, sort_array

from rooftally.operators import sampling, sketches
from rooftally.queries import estimates
from rooftally.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def check_quantiles(result, groups):
    actual = {
        (day, region, p): (n, square) for day, region, p, n, square in to_tuples(result)
    }
    assert len(actual) == 5 * len(groups)
    for day, region, squares in groups:
        sizes, values = zip(*(actual[day, region, p] for p in sketches.PERCENTILES))
        assert set(sizes) == {len(squares)}
        assert list(values) == sorted(values)
        for percentile, value in zip(sketches.PERCENTILES, values):
            lower_rank = bisect_left(squares, value)
            upper_rank = bisect_right(squares, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile / 100 + 0.005) * len(squares)
            assert upper_rank >= (percentile / 100 - 0.005) * len(squares)


def test_quantiles_are_within_rank_error(spark, tables_dir):
    groups_sql = """SELECT run_date, region, list(square ORDER BY square)
                FROM staged_listings WHERE isfinite(square) GROUP BY ALL"""
    result = estimates.approx_square_quantiles(spark, tables_dir)
    check_quantiles(result, to_tuples(run_sql(tables_dir, groups_sql)))


def test_quantiles_handle_skewed_groups_across_many_partitions(spark):
    listings = spark.range(0, 300_000, numPartitions=40).selectExpr(
        "DATE'2024-02-28' AS run_date",
        "if(id % 3 = 0, NULL, string(int(sqrt(pmod(hash(id), 300000))))) AS region",
        "double(hash(id, 1)) AS square",
    )
    groups = listings.groupBy("run_date", "region").agg(
        sort_array(collect_list("square"))
    )
    check_quantiles(sketches.approx_square_quantiles(listings), to_tuples(groups))


def test_distinct_house_counts_are_within_tolerance(spark, tables_dir):
    daily_ids_sql = """SELECT run_date, region, list(house_id) FROM raw_listings
              WHERE house_id IS NOT NULL GROUP BY ALL ORDER BY run_date"""
    estimated = estimates.approx_distinct_houses(spark, tables_dir)
    actual = {row[:2]: row[2:] for row in to_tuples(estimated)}
    seen = defaultdict(set)
    for day, region, ids in to_tuples(run_sql(tables_dir, daily_ids_sql)):
        seen[region].update(ids)
        row_count, daily_distinct, cumulative_distinct = actual.pop((day, region))
        assert row_count == len(ids)
        assert daily_distinct == pytest.approx(len(set(ids)), rel=0.05, abs=2)
        assert cumulative_distinct == pytest.approx(len(seen[region]), rel=0.05, abs=2)
    assert not actual


def test_house_sketch_size_is_bounded(spark):
    listings = spark.range(1_000_000).selectExpr(
        "date_add('2024-02-28', int(id div 500000)) AS run_date",
        "'r' AS region",
        "id % 700000 AS house_id",
    )
    sketches_df = sketches.house_sketches(listings)
    assert sketches_df.select(F.max(length("sketch"))).first()[0] < 33_000
    latest = max(sketches.distinct_houses_by_day(sketches_df).collect())
    assert (latest.day_houses, latest.houses_to_date) == pytest.approx(
        (5e5, 7e5), rel=0.02
    )


def check_frequent(result, input_df):
    table = input_df.toArrow()
    counts = Counter(
        (c, v) for c in table.schema.names for v in table[c].drop_null().to_pylist()
    )
    actual = {
        (column, value): estimate for column, value, estimate in to_tuples(result)
    }
    assert {key for key, count in counts.items() if count >= 0.005 * len(table)} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert counts[key] >= 0.004 * len(table)
        assert abs(estimate - counts[key]) <= 0.001 * len(table)


def test_frequent_values_are_within_error_bounds(spark, tables_dir):
    df = read_table(spark, tables_dir, "raw_listings").select(
        *sketches.FREQUENT_VALUE_COLUMNS
    )
    check_frequent(estimates.approx_frequent_values(spark, tables_dir), df)


def test_frequent_values_at_threshold_with_high_cardinality(spark):
    df = spark.range(0, 400_000, numPartitions=12).selectExpr(
        """CASE WHEN id % 200 < 20 THEN concat('часто', id % 200)
                WHEN id % 250 = 21 THEN 'почти' ELSE string(id) END AS crowded""",
        "string(id % 200) AS even",
        "if(id % 3 = 0, '', NULL) AS sparse",
    )
    check_frequent(sketches.approx_frequent_values(df, df.columns), df)


def check_sample(sample, ids_by_region):
    sampled_ids = defaultdict(list)
    relative_ranks = []
    for region, house_id, size in to_tuples(sample):
        assert size == len(ids_by_region[region])
        sampled_ids[region].append(house_id)
        relative_ranks.append((ids_by_region[region].index(house_id) + 0.5) / size)
    for region, ids in ids_by_region.items():
        assert (
            len(sampled_ids[region])
            == len(set(sampled_ids[region]))
            == math.ceil(len(ids) / 50)
        )
    if relative_ranks:
        assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(relative_ranks)
        )


def test_audit_sample_is_stratified_by_region(spark, tables_dir):
    house_ids_sql = """
        SELECT region, list(DISTINCT house_id ORDER BY house_id) FROM mart_listings GROUP BY 1"""
    ids_by_region = dict(to_tuples(run_sql(tables_dir, house_ids_sql)))
    check_sample(estimates.region_audit_sample(spark, tables_dir), ids_by_region)


def test_audit_sample_depends_on_seed_not_partitioning_or_duplicates(spark):
    mart = spark.range(30_001).selectExpr("string(NULL) AS region", "id AS house_id")
    sample = to_tuples(sampling.region_audit_sample(mart, seed=4))
    check_sample(sample, {None: list(range(30_001))})
    assert_same_rows(
        sampling.region_audit_sample(mart.union(mart).repartition(5), seed=4), sample
    )
    assert (
        len(set(sample) & set(to_tuples(sampling.region_audit_sample(mart, seed=5))))
        < 50
    )
