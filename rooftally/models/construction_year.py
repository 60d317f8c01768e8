"""Estimate a house's construction year from its description.

Wall material, roof, heating and height all correlate with the construction period. A naive Bayes
classifier maps the terms of a description to a probability per decade. The estimate is the median
of that distribution, which minimises the expected absolute error.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from rooftally.functions.measures import decade
from rooftally.models.evaluation import evaluate, held_out
from rooftally.operators.dedup import deduplicate_houses
from rooftally.runtime import materialize
from rooftally.sources.filesystem import Folder

# Valid label range. Estimates are clamped to the same range.
FIRST_YEAR, LAST_YEAR = 1800, 2025

# A term is a word optionally followed by a count, such as "этажей: 9".
TERM = r"\p{L}++(?:: ?[0-9]++)?"
TERM_BUCKETS = 2**12

# Additive smoothing pseudo-count per bucket. It is small because most buckets are empty.
SMOOTHING = 0.02

_METADATA_FILE = "year_model.json"
_CLASSIFIER_DIR = "classifier"


@dataclass(frozen=True)
class YearModel:
    """Naive Bayes construction year model whose classes are the sorted ``decades``.

    All three fields are empty or None if there was no training data.
    """

    decades: list[int]
    median_year: float | None
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, houses: DataFrame) -> YearModel:
        """Fit on labelled houses with a ``description`` column."""
        decades, median = houses.select(
            sort_array(collect_set(decade())), F.median("maintenance_year")
        ).first()
        if not decades:
            return cls([], None, None)
        label = array_position(lit(decades), decade()) - 1
        examples = _with_features(houses).withColumn("label", label)
        return cls(decades, median, NaiveBayes(smoothing=SMOOTHING).fit(examples))

    def predict(self, houses: DataFrame) -> DataFrame:
        """Add ``estimated_year``. Houses without a description get roughly the overall median."""
        if self.classifier is None:
            return houses.withColumn("estimated_year", lit(None).cast("double"))
        return (
            self.classifier.transform(_with_features(houses))
            .withColumn("chances", vector_to_array("probability"))
            .select(*houses.columns, self._median_of("chances").alias("estimated_year"))
        )

    def save(self, folder: Folder) -> None:
        if self.classifier is not None:
            self.classifier.save((folder / _CLASSIFIER_DIR).path)
        folder.write_note(_METADATA_FILE, json.dumps([self.decades, self.median_year]))

    @classmethod
    def load(cls, folder: Folder) -> YearModel:
        decades, median = json.loads(folder.read_note(_METADATA_FILE))
        classifier = (
            NaiveBayesModel.load((folder / _CLASSIFIER_DIR).path) if decades else None
        )
        return cls(decades, median, classifier)

    def _median_of(self, probability_column: str) -> Column:
        """Return the median of the predicted distribution, interpolated linearly within a decade."""

        def merge(acc: Column, entry: Column) -> Column:
            interpolated = (
                entry["decade"]
                - 0.5
                + 10 * try_divide(0.5 - acc["passed"], entry["chance"])
            )
            year = when(acc["passed"] < 0.5, interpolated).otherwise(acc["year"])
            return struct(
                (acc["passed"] + entry["chance"]).alias("passed"), year.alias("year")
            )

        distribution = zip_with(
            lit(self.decades),
            probability_column,
            lambda start, prob: struct(start.alias("decade"), prob.alias("chance")),
        )
        initial = expr("struct(0D AS passed, double(NULL) AS year)")
        year = aggregate(distribution, initial, merge)["year"]
        return greatest(lit(FIRST_YEAR), least(year, lit(LAST_YEAR)))


def estimate_construction_year(mart: DataFrame, folder: Folder) -> DataFrame:
    """Estimate every house's year and save the model and its metrics to a new ``folder``."""
    houses = materialize(deduplicate_houses(mart, ["maintenance_year", "description"]))
    is_labelled = col("maintenance_year").between(FIRST_YEAR, LAST_YEAR)
    model = YearModel.fit(houses.filter(is_labelled & ~held_out()))
    model.save(folder)
    predictions = model.predict(houses)
    evaluate(
        folder,
        predictions.filter(is_labelled & (col("description") != "")),
        "mean absolute error in years",
        model=F.abs(col("estimated_year") - col("maintenance_year")),
        baseline=F.abs(lit(model.median_year) - col("maintenance_year")),
    )
    return predictions.select(
        "house_id", "maintenance_year", held_out(), "estimated_year"
    )


def _with_features(houses: DataFrame) -> DataFrame:
    text = lower(coalesce("description", lit("")))
    tokenized = houses.withColumn("terms", regexp_extract_all(text, lit(TERM), 0))
    hasher = HashingTF(
        numFeatures=TERM_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    return hasher.transform(tokenized)
