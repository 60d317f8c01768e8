"""Test models against their baselines on held-out houses and check for label leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from rooftally.models.anomalies import suspicious_listing_scores
from rooftally.models.construction_year import YearModel, estimate_construction_year
from rooftally.models.evaluation import Evaluation
from rooftally.models.population import PopulationModel, estimate_population
from rooftally.models.region import RegionModel, estimate_region
from rooftally.models.segments import SEGMENTS_TABLE, building_segments
from rooftally.queries.shared_sql import USABLE_SQUARE, VALID_POINT, houses
from rooftally.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, run_sql

# (estimator, model class, label column, incorrect label value, SQL filter for eligible rows)
ESTIMATORS = [
    (estimate_population, PopulationModel, "population", 9999, USABLE_SQUARE),
    (estimate_construction_year, YearModel, "maintenance_year", 1801, "true"),
    (estimate_region, RegionModel, "region", "wrong", VALID_POINT),
]


@pytest.fixture
def folder(lake):
    return lake.folder("model")


def score_houses(spark, estimator, tables_dir, folder, predicate):
    """Join houses to their predictions and return the training and held-out splits."""
    result = estimator(read_table(spark, tables_dir, "mart_listings"), folder)
    estimates = result.select("house_id", col(result.columns[-1]).alias("estimate"))
    pdf = run_sql(tables_dir, f"FROM {houses(predicate)}").to_pandas()
    pdf = pdf.merge(estimates.toArrow().to_pandas(), validate="1:1")
    return pdf[pdf.house_id % 5 != 0], pdf[pdf.house_id % 5 == 0]


def test_population_model_round_trip_preserves_all_levels(spark, folder):
    train_df = spark.range(12_000).selectExpr(
        "string(id) AS region",
        "100.0D AS square",
        "1990 AS maintenance_year",
        "int(1 + id) AS population",
    )
    PopulationModel.fit(train_df).save(folder)
    estimates = (
        PopulationModel.load(folder).predict(train_df).select("estimated_population")
    )
    assert estimates.distinct().count() == 12_000


def test_population_error(spark, sample_dir, folder):
    splits = score_houses(spark, estimate_population, sample_dir, folder, USABLE_SQUARE)
    train, test = (split[split.population > 0] for split in splits)
    error = np.abs(np.log(test.estimate / test.population)).mean()
    baseline_estimates = test.square * (train.population / train.square).median()
    baseline = np.abs(np.log(baseline_estimates / test.population)).mean()
    assert len(test) >= 100 and error <= 1.1 * baseline
    metrics = Evaluation.load(folder)
    assert (metrics.model, metrics.baseline) == pytest.approx(
        (error, baseline), rel=0.01
    )


def test_construction_year_error(spark, sample_dir, folder):
    splits = score_houses(spark, estimate_construction_year, sample_dir, folder, "true")
    train, test = (
        split[split.maintenance_year.between(1800, 2025)] for split in splits
    )
    test = test[test.description.str.len() > 0]
    error = (test.estimate - test.maintenance_year).abs().mean()
    baseline = (train.maintenance_year.median() - test.maintenance_year).abs().mean()
    assert len(test) >= 100 and error <= 0.7 * baseline
    metrics = Evaluation.load(folder)
    assert (metrics.model, metrics.baseline) == pytest.approx((error, baseline))


def test_region_accuracy(spark, sample_dir, folder):
    splits = score_houses(spark, estimate_region, sample_dir, folder, VALID_POINT)
    train, test = (
        split.assign(cell=split.latitude // 1 * 1000 + split.longitude // 1).dropna(
            subset="region"
        )
        for split in splits
    )
    mode_by_cell = train.groupby("cell").region.agg(
        lambda regions: regions.mode().min()
    )
    accuracy = (test.estimate == test.region).mean()
    baseline = (test.cell.map(mode_by_cell) == test.region).mean()
    assert len(test) >= 100 and accuracy >= baseline - 0.05
    metrics = Evaluation.load(folder)
    assert (metrics.model, metrics.baseline) == pytest.approx((accuracy, baseline))


@pytest.mark.parametrize(
    ("estimator", "model", "label", "wrong", "usable"),
    ESTIMATORS,
    ids=[e[2] for e in ESTIMATORS],
)
def test_edge_case_houses(
    spark, lake, folder, awkward_dir, estimator, model, label, wrong, usable
):
    result = estimator(read_table(spark, awkward_dir, "mart_listings"), folder)
    pred_col = result.columns[-1]
    expected_sql = f"SELECT house_id, {label}, house_id % 5 = 0 FROM {houses(usable)}"
    assert_same_rows(result.drop(pred_col), run_sql(awkward_dir, expected_sql))
    training_labels = [
        row[label] for row in result.where("NOT held_out").dropna().collect()
    ]
    validators = {
        "population": lambda value: 0 < value < np.inf,
        "maintenance_year": lambda value: 1800 <= value <= 2025,
        "region": lambda value: value in training_labels,
    }
    assert all(validators[label](row[pred_col]) for row in result.collect())

    houses_df = spark.createDataFrame(run_sql(awkward_dir, f"FROM {houses(usable)}"))
    rescored = model.load(folder).predict(houses_df.drop(label))
    assert_same_rows(
        rescored.select("house_id", pred_col), result.select("house_id", pred_col)
    )

    corrupted_label = when(col("house_id") % 5 == 0, wrong).otherwise(col(label))
    retrained = estimator(
        houses_df.withColumn(label, corrupted_label), lake.folder("misled")
    )
    assert_same_rows(
        retrained.select("house_id", pred_col), result.select("house_id", pred_col)
    )


@pytest.mark.parametrize("house_ids", [[], [5], [5, 6]])
@pytest.mark.parametrize("estimator", [entry[0] for entry in ESTIMATORS])
def test_estimates_are_null_only_without_training_data(
    spark, folder, estimator, house_ids
):
    house = dict(
        latitude=1.0,
        longitude=2.0,
        maintenance_year=1950,
        square=9.0,
        population=3,
        region="",
    )
    mart = make_df(
        spark, "mart_listings", [{"house_id": n, **house} for n in house_ids]
    )
    is_null = [row[-1] is None for row in estimator(mart, folder).collect()]
    assert is_null == [6 not in house_ids] * len(house_ids)


def check_segments(result, num_segments=6):
    pdf = result.toArrow().to_pandas().sort_values(["square", "house_id"])
    points = np.column_stack(
        [pdf.maintenance_year, np.log(pdf.square), np.log(pdf.population)]
    )
    varies = np.ptp(points, axis=0) > 0
    points = np.where(varies, points - points.mean(0), 0) / np.where(
        varies, points.std(0), 1
    )
    labels = pdf.segment.to_numpy() - 1
    assert set(labels) == set(range(min(num_segments, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == segment].mean(0) for segment in sorted(set(labels))]
    )
    assert (np.diff(centroids[:, 1]) >= -1e-12).all()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    squared_errors = squared_distances[np.arange(len(labels)), labels]
    assert (squared_errors <= squared_distances.min(1) + 1e-12).mean() >= 0.95
    bands = [band for band in np.array_split(points, num_segments) if len(band)]
    assert (
        squared_errors.sum()
        <= sum(((band - band.mean(0)) ** 2).sum() for band in bands) + 1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_converge_and_beat_area_quantile_baseline(
    spark, request, folder, tables
):
    tables_dir = request.getfixturevalue(tables)
    result = building_segments(read_table(spark, tables_dir, "mart_listings"), folder)
    check_segments(result)
    eligible_sql = houses(
        f"maintenance_year IS NOT NULL AND {USABLE_SQUARE} AND population > 0"
    )
    expected_sql = (
        f"SELECT house_id, maintenance_year, square, population FROM {eligible_sql}"
    )
    assert_same_rows(result.drop("segment"), run_sql(tables_dir, expected_sql))
    saved_df = spark.read.parquet((folder / SEGMENTS_TABLE).path)
    assert_same_rows(
        saved_df.select("segment", "houses"), result.groupBy("segment").count()
    )


@pytest.mark.parametrize(
    "years",
    [
        [1950],
        [1950] * 9,
        [1950, 1960, 1970] * 8,
        [1950] * 60 + [1900, 1901, 1990, 1991, 1992, 2000],
    ],
    ids=["one house", "one point", "three points", "one point dominates"],
)
def test_segments_handle_few_distinct_points(spark, folder, years):
    rows = [
        {"house_id": n, "maintenance_year": year, "square": 70.1, "population": 3}
        for n, year in enumerate(years)
    ]
    check_segments(building_segments(make_df(spark, "mart_listings", rows), folder))


def test_segments_are_empty_without_eligible_houses(spark, folder):
    assert building_segments(
        make_df(spark, "mart_listings", [{"house_id": 1}]), folder
    ).isEmpty()


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    def make_house(n):
        is_timber = n % 2
        return {
            "house_id": n,
            "latitude": 55.5,
            "longitude": 37.5,
            "region": "Центр",
            "locality_name": "Большой",
            "maintenance_year": (1900 if is_timber else 1970) + n % 20,
            "square": 200.0 if is_timber else 6000.0,
            "population": 8 if is_timber else 240,
            "description": ("Бревенчатый" if is_timber else "Панельный")
            + f" дом, этажей: {1 if is_timber else 9}, подъездов: {1 if is_timber else 3}.",
        }

    anomalies = {
        1000: ({"maintenance_year": 1905}, "year_for_walls"),
        1002: ({"population": 2}, "residents_for_area"),
        1004: ({"square": 200.0, "population": 8}, "area_for_layout"),
        1006: ({"latitude": 37.5, "longitude": 55.5}, "point_for_locality"),
        1008: ({"region": "Север"}, "region_for_point"),
    }
    rows = [
        *map(make_house, range(600)),
        *({**make_house(n), **e} for n, (e, _) in anomalies.items()),
    ]
    scores = suspicious_listing_scores(
        make_df(spark, "mart_listings", [*rows, {"house_id": 9999}])
    )
    ranked = scores.orderBy(desc("score")).select("house_id", "main_reason")
    assert_same_rows(
        ranked.limit(5), [(n, reason) for n, (_, reason) in anomalies.items()]
    )
    assert scores.where("house_id = 9999").first()[1:3] == (0.0, None)


def test_anomaly_scores_are_finite_for_all_edge_case_houses(
    spark, awkward_dir, tiny_groups
):
    scores = suspicious_listing_scores(read_table(spark, awkward_dir, "mart_listings"))
    assert_same_rows(
        scores.where("score BETWEEN 0 AND 100").select("house_id"),
        run_sql(awkward_dir, "SELECT DISTINCT house_id FROM mart_listings"),
    )
