"""Estimate a house's population from its floor area, age and region.

Population is roughly proportional to area, and some register entries are off by a factor of 10 or
100. The model therefore fits the log of residents per square metre using medians, which are robust
to such outliers: a global median, then a correction per level of each factor (one sweep of Tukey's
median polish).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    percentile_approx,
)

from rooftally.functions.measures import is_finite_positive
from rooftally.models.evaluation import evaluate, held_out
from rooftally.operators.dedup import deduplicate_houses
from rooftally.runtime import run_concurrently, materialize
from rooftally.sources.filesystem import Folder

FACTORS = {
    "size": "string(floor(log2(square)))",
    "age": "string(floor(maintenance_year / 10))",
    "place": "region",
}

# Sample size at which a correction is shrunk by half. Its weight approaches 1 for larger samples.
SHRINKAGE_HOUSES = 50

MEDIAN_ACCURACY = 1000

_METADATA_FILE = "population_model.json"


@dataclass(frozen=True)
class PopulationModel:
    """Median polish model of log population density.

    ``density`` is the median log of residents per square metre, or None without training data.
    ``corrections`` maps each factor to a materialized table of ``level`` and ``correction``.
    """

    density: float | None
    corrections: dict[str, DataFrame]

    @classmethod
    def fit(cls, houses: DataFrame) -> PopulationModel:
        """Fit on houses with a positive ``population`` and a finite positive ``square``."""
        log_density = log("population") - log("square")
        model = cls(houses.select(_median(log_density)).first()[0], {})
        for factor, level_expr in FACTORS.items():
            residual = log("population") - log("estimated_population")
            shrinkage_weight = count("*") / (count("*") + SHRINKAGE_HOUSES)
            factor_corrections = materialize(
                model.predict(houses)
                .groupBy(expr(level_expr).alias("level"))
                .agg((_median(residual) * shrinkage_weight).alias("correction"))
                .filter(isnotnull("level"))
            )
            model = cls(
                model.density, {**model.corrections, factor: factor_corrections}
            )
        return model

    def predict(self, houses: DataFrame) -> DataFrame:
        """Add ``estimated_population``, which is finite and positive."""
        predictions = houses.withColumn("log_estimate", self.log_baseline())
        for factor, factor_corrections in self.corrections.items():
            predictions = (
                predictions.withColumn("level", expr(FACTORS[factor]))
                .join(factor_corrections, "level", "left")
                .withColumn(
                    "log_estimate", expr("log_estimate + coalesce(correction, 0)")
                )
                .drop("level", "correction")
            )
        # Clamp to [-700, 700] so that exp() neither overflows nor underflows a double.
        clamped = expr(
            "if(abs(log_estimate) > 700, sign(log_estimate) * 700, log_estimate)"
        )
        return predictions.select(
            *houses.columns, exp(clamped).alias("estimated_population")
        )

    def log_baseline(self) -> Column:
        """Return the log of the baseline estimate, which uses only the global density."""
        return log("square") + lit(self.density).cast("double")

    def save(self, folder: Folder) -> None:
        tables = self.corrections.items()
        run_concurrently(
            folder.spark,
            (partial(t.write.parquet, (folder / f).path) for f, t in tables),
        )
        folder.write_note(_METADATA_FILE, json.dumps({"density": self.density}))

    @classmethod
    def load(cls, folder: Folder) -> PopulationModel:
        reader = folder.spark.read.schema("level string, correction double")
        corrections = {
            factor: reader.parquet((folder / factor).path) for factor in FACTORS
        }
        return cls(json.loads(folder.read_note(_METADATA_FILE))["density"], corrections)


def estimate_population(mart: DataFrame, folder: Folder) -> DataFrame:
    """Estimate the population of every house with a valid area.

    Saves the model and its metrics to a new ``folder``.
    """
    houses = materialize(
        deduplicate_houses(
            mart.filter(is_finite_positive("square")),
            ["maintenance_year", "square", "population", "region"],
        )
    )
    is_labelled = col("population") > 0
    model = PopulationModel.fit(houses.filter(is_labelled & ~held_out()))
    model.save(folder)
    predictions = model.predict(houses)
    evaluate(
        folder,
        predictions.filter(is_labelled),
        "mean absolute log ratio",
        model=F.abs(log("estimated_population") - log("population")),
        baseline=F.abs(model.log_baseline() - log("population")),
    )
    return predictions.select(
        "house_id", "population", held_out(), "estimated_population"
    )


def _median(values: Column) -> Column:
    return percentile_approx(values, 0.5, MEDIAN_ACCURACY)
