"""Estimate a house's region from its coordinates.

Each cell of a hierarchical grid is assigned a region by plurality vote of its training houses.
Predictions use the smallest enclosing cell with enough votes, so borders are precise in dense areas
and remote houses fall back to coarser cells. Model size is bounded by the number of grid cells,
regardless of the number of houses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    expr,
    floor,
    inline,
    isnotnull,
    min_by,
    negative,
    struct,
    when,
)

from rooftally.functions.geo import is_valid_point
from rooftally.models.evaluation import evaluate, held_out
from rooftally.operators.dedup import deduplicate_houses
from rooftally.operators.skew import lookup
from rooftally.runtime import materialize
from rooftally.sources.filesystem import Folder

# Zoom 0 has 2^DEGREE_ZOOM cells per degree on each axis. Each zoom level doubles the cell width,
# and the last level covers the whole globe with a single cell.
DEGREE_ZOOM = 3
ZOOMS = (0, 2, DEGREE_ZOOM, 4, 5, 6, 8, 12)

# Minimum votes in sub-degree cells, so one or two mislabelled houses cannot decide the region.
MIN_LOCAL_VOTES = 3

_CELL_KEYS = ["zoom", "cell_y", "cell_x"]
_TABLE = "winners"
_SCHEMA = "zoom int, cell_y bigint, cell_x bigint, winner string"


@dataclass(frozen=True)
class RegionModel:
    """Lookup table of the most frequent region (``winner``) in each cell with enough votes."""

    winners: DataFrame

    @classmethod
    def fit(cls, houses: DataFrame) -> RegionModel:
        """Fit on houses with valid coordinates and a region, breaking ties by ascending name."""
        votes = (
            houses.groupBy(_base_cell(), "region")
            .count()
            .select("region", "count", _explode_zoom_cells())
            .groupBy(*_CELL_KEYS, "region")
            .agg(F.sum("count").alias("votes"))
            .filter((col("zoom") >= DEGREE_ZOOM) | (col("votes") >= MIN_LOCAL_VOTES))
        )
        top_region = F.min(struct(negative("votes"), "region"))["region"]
        return cls(votes.groupBy(*_CELL_KEYS).agg(top_region.alias("winner")))

    def predict(self, houses: DataFrame) -> DataFrame:
        """Add ``estimated_region`` and the one-degree grid baseline, ``degree_region``."""
        houses_with_cell = houses.select("*", _base_cell())
        degree_region = when(col("zoom") == DEGREE_ZOOM, col("winner"))
        cell_predictions = (
            houses_with_cell.select("spot")
            .distinct()
            .select("spot", _explode_zoom_cells())
            .join(self.winners, _CELL_KEYS)
            .groupBy("spot")
            .agg(
                min_by("winner", "zoom").alias("estimated_region"),
                F.max(degree_region).alias("degree_region"),
            )
        )
        return lookup(
            houses_with_cell, materialize(cell_predictions), ["spot"], "left"
        ).drop("spot")

    def save(self, folder: Folder) -> None:
        self.winners.write.parquet((folder / _TABLE).path)

    @classmethod
    def load(cls, folder: Folder) -> RegionModel:
        return cls(folder.spark.read.schema(_SCHEMA).parquet((folder / _TABLE).path))


def estimate_region(mart: DataFrame, folder: Folder) -> DataFrame:
    """Estimate the region of every house with valid coordinates.

    Saves the model and its metrics to a new ``folder``.
    """
    houses = materialize(
        deduplicate_houses(
            mart.filter(is_valid_point()), ["latitude", "longitude", "region"]
        )
    )
    RegionModel.fit(houses.filter(isnotnull("region") & ~held_out())).save(folder)
    predictions = RegionModel.load(folder).predict(houses)
    evaluate(
        folder,
        predictions.filter(isnotnull("region")),
        "accuracy",
        model=equal_null("estimated_region", "region").cast("int"),
        baseline=equal_null("degree_region", "region").cast("int"),
    )
    return predictions.select("house_id", "region", held_out(), "estimated_region")


def _base_cell() -> Column:
    """Return a row's grid cell at zoom 0, indexed from the south-west corner of the map."""
    cells_per_degree = 2**DEGREE_ZOOM
    return struct(
        (floor(col("latitude") * cells_per_degree) + 90 * cells_per_degree).alias("y"),
        (floor(col("longitude") * cells_per_degree) + 180 * cells_per_degree).alias(
            "x"
        ),
    ).alias("spot")


def _explode_zoom_cells() -> Column:
    """Explode the base cell (``spot``) into its enclosing cell at each zoom level."""
    cells = (
        f"struct({z} AS zoom, shiftright(spot.y, {z}) AS cell_y, shiftright(spot.x, {z}) AS cell_x)"
        for z in ZOOMS
    )
    return inline(array(*map(expr, cells)))
