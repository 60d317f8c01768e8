"""A spatial self-join that avoids skew regardless of point density.

Points are mapped to a 3D integer lattice scaled to the search radius, so the poles and the
antimeridian need no special handling. The lattice is partitioned into cubic cells, and each cell's
summary is joined to those of nearby cells. The caller resolves the pairs it can from the summaries.
Pairs of small cells are then compared site by site, and the rest are subdivided. Row size, rows per
join key and group size all stay bounded as point density grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from rooftally.functions.geo import EARTH_RADIUS_M, unit_vector
from rooftally.operators.skew import lookup, get_max_group_rows
from rooftally.runtime import materialize, materialize_with_metric

AXES = ("x", "y", "z")

# The radius equals the diagonal of a cube 2^CLIQUE_BITS lattice units wide, so all points in such a
# cube are neighbours. A unit is a few nanometres, matching the precision of the input coordinates.
CLIQUE_BITS = 34
RADIUS_SQUARED = 3.0 * 4.0**CLIQUE_BITS

# Top-level cells are under five radii wide. Wider cells waste distance computations in dense areas,
# and narrower cells produce more cell pairs in sparse areas.
TOP_BITS = CLIQUE_BITS + 3

# Maximum number of sites for a cell to count as small.
CELL_SITES = 2048

# Maximum halvings of the cell width per refinement, which bounds the fan-out of each cell pair.
MAX_HALVINGS = 3

# Number of distances computed per block, sized to fit in the CPU cache.
BLOCK_DISTANCES = 2**14

# Callback that maps sites from two cells and their squared distance matrix to output columns.
Comparison = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def with_lattice_coordinates(points: DataFrame, radius_m: float) -> DataFrame:
    """Add the lattice coordinates ``x``, ``y`` and ``z`` for a great-circle radius."""
    if not 0.1 <= radius_m <= EARTH_RADIUS_M:
        raise ValueError(
            "the radius must lie between 0.1 m and the radius of the Earth"
        )
    chord = 2 * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    scale = math.sqrt(RADIUS_SQUARED) / chord
    return points.withColumns(
        {axis: floor(coord * scale) for axis, coord in unit_vector().items()}
    )


def grid_cell(bits: int, point_column: str = "") -> Column:
    """Return the cell of width ``2^bits`` containing the row's point or ``point_column`` struct."""
    prefix = f"{point_column}." if point_column else ""
    return expr(
        f"struct({', '.join(f'shiftright({prefix}{a}, {bits}) AS {a}' for a in AXES)})"
    )


def min_squared_distance() -> Column:
    """Return a lower bound on the squared distance between the sites of two paired cells."""
    return _squared_norm(
        "greatest(here.low.{a} - there.high.{a}, there.low.{a} - here.high.{a}, 0)"
    )


def max_squared_diameter() -> Column:
    """Return an upper bound on the squared distance between sites in a pair's first cell."""
    return _squared_norm("here.high.{a} - here.low.{a}")


def all_within_radius() -> Column:
    """Check whether every site in one cell is within the radius of every site in the other."""
    max_delta = "greatest(here.high.{a} - there.low.{a}, there.high.{a} - here.low.{a})"
    return _squared_norm(max_delta) <= RADIUS_SQUARED


def both_cells_small() -> Column:
    """Check whether both cells of a pair are small enough to compare site by site."""
    return col("here.small") & col("there.small")


@dataclass(frozen=True)
class Grid:
    """One grid level: its ``cells`` and the ordered cell ``pairs`` that may contain neighbours.

    Each pair has ``here`` and ``there`` structs containing the ``cell``, its ``site_count``, a
    ``small`` flag, the bounding box corners ``low`` and ``high``, and the caller's summaries.
    Self-pairs are included. ``fullest`` is the maximum ``site_count``.
    """

    sites: DataFrame
    summaries: Sequence[Column]
    bits: int
    cells: DataFrame
    fullest: int
    pairs: DataFrame

    @classmethod
    def over(cls, sites: DataFrame, summaries: Sequence[Column]) -> Grid:
        """Build the top level from materialized ``sites``, assuming few share a lattice point."""
        cells, max_site_count = _aggregate_cells(sites, summaries, TOP_BITS)
        radius = math.ceil(math.sqrt(RADIUS_SQUARED))
        probes = cells.select(struct("*").alias("here"))
        for axis in AXES:
            first = shiftright(col(f"here.low.{axis}") - radius, TOP_BITS)
            last = shiftright(col(f"here.high.{axis}") + radius, TOP_BITS)
            probes = probes.withColumn(axis, explode(sequence(first, last)))
        pairs = probes.join(
            cells.select("cell.*", struct("*").alias("there")), list(AXES)
        )
        return cls(
            sites,
            summaries,
            TOP_BITS,
            cells,
            max_site_count,
            _filter_pairs_within_radius(pairs),
        )

    @property
    def crowded(self) -> bool:
        """Whether any cell exceeds the capacity of a small cell."""
        return self.fullest > _get_cell_capacity(self.sites)

    def lookup(self, sites_with_cell: DataFrame, cell_lookup: DataFrame) -> DataFrame:
        """Join this level's site rows to a lookup table with one row per ``cell``.

        The maximum site count is already known, so skew detection runs only if a cell is skewed.
        """
        if self.fullest <= get_max_group_rows(sites_with_cell.sparkSession):
            return sites_with_cell.join(cell_lookup, "cell")
        return lookup(sites_with_cell, cell_lookup, ["cell"])

    def compare(
        self, small_pairs: DataFrame, comparison: Comparison, schema: str
    ) -> DataFrame:
        """Apply ``comparison`` to pairs of small cells and return its output rows.

        The callback receives each cell's sites sorted by their columns, possibly in several blocks
        and with out-of-range sites pruned. Site pairs are never materialized as rows.
        """
        sites_with_cell = self.sites.select(
            grid_cell(self.bits).alias("cell"), struct("*").alias("site")
        )
        if self.crowded:
            sites_with_cell = self.lookup(
                sites_with_cell, self.cells.filter("small").select("cell")
            )
        # These rows are small but expensive to process, so a broadcast would limit parallelism.
        site_lists = (
            sites_with_cell.groupBy("cell")
            .agg(sort_array(collect_list("site")))
            .hint("merge")
        )
        pairs_with_sites = (
            small_pairs.selectExpr("here.cell AS here_cell", "there.cell AS there_cell")
            .join(site_lists.toDF("there_cell", "there"), "there_cell")
            .join(site_lists.toDF("here_cell", "here"), "here_cell")
        )

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    comparison(*block)
                    for left, right in zip(
                        _unpack_sites(batch["here"]), _unpack_sites(batch["there"])
                    )
                    for block in _distance_blocks(left, right)
                ]
                if results:
                    yield pa.record_batch(
                        {
                            name: np.concatenate([part[name] for part in results])
                            for name in results[0]
                        }
                    )

        return pairs_with_sites.select("here", "there").mapInArrow(
            compare_batches, schema
        )

    def refine(self, unresolved_pairs: DataFrame) -> Grid | None:
        """Build the next finer level for ``unresolved_pairs``, or return None if there are none."""
        if not self.crowded:
            return None
        widths = (
            expr(f"if({side}.small, 0, {side}.high.{axis} - {side}.low.{axis})")
            for side in ("here", "there")
            for axis in AXES
        )
        parents, max_width = materialize_with_metric(
            unresolved_pairs.select(
                col("here.cell").alias("here_parent"),
                col("there.cell").alias("there_parent"),
                greatest(*widths).alias("width"),
            ),
            F.max("width"),
        )
        if max_width is None:
            return None
        # Halving the width quarters a cell's ground area. Clustered sites need more halvings.
        halvings = min(
            math.ceil(math.log(self.fullest / _get_cell_capacity(self.sites), 4)),
            MAX_HALVINGS,
        )
        bits = max(min(self.bits, max_width.bit_length()) - halvings, 0)
        parent_cells = parents.select(
            explode(array("here_parent", "there_parent")).alias("cell")
        )
        sites_with_cell = self.sites.withColumn("cell", grid_cell(self.bits))
        sites = materialize(
            self.lookup(sites_with_cell, parent_cells.distinct()).drop("cell")
        )
        cells, max_site_count = _aggregate_cells(sites, self.summaries, bits)

        def get_child_cells(side: str) -> DataFrame:
            parent = grid_cell(self.bits - bits, "cell")
            return cells.select(parent.alias(f"{side}_parent"), struct("*").alias(side))

        pairs = parents.join(get_child_cells("there"), "there_parent")
        pairs = pairs.join(get_child_cells("here"), "here_parent")
        return Grid(
            sites,
            self.summaries,
            bits,
            cells,
            max_site_count,
            _filter_pairs_within_radius(pairs),
        )


def _squared_norm(axis_expr: str) -> Column:
    """Return the squared norm of a vector given as a SQL template with ``{a}`` for the axis."""
    return expr(
        " + ".join(
            f"double({axis_expr}) * double({axis_expr})".format(a=a) for a in AXES
        )
    )


def _filter_pairs_within_radius(pairs: DataFrame) -> DataFrame:
    return pairs.select("here", "there").filter(
        min_squared_distance() <= RADIUS_SQUARED
    )


def _get_cell_capacity(sites: DataFrame) -> int:
    return min(CELL_SITES, get_max_group_rows(sites.sparkSession))


def _aggregate_cells(
    sites: DataFrame, summaries: Sequence[Column], bits: int
) -> tuple[DataFrame, int]:
    """Return the non-empty cells of width ``2^bits`` and their maximum site count."""
    cells = sites.groupBy(grid_cell(bits).alias("cell")).agg(
        count("*").alias("site_count"),
        ((count("*") <= _get_cell_capacity(sites)) | lit(bits == 0)).alias("small"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        *summaries,
    )
    return materialize_with_metric(cells, coalesce(F.max("site_count"), lit(0)))


def _unpack_sites(site_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of sites to a NumPy structured array."""
    sites = site_lists.flatten()
    fields = [field.to_numpy(zero_copy_only=False) for field in sites.flatten()]
    records = np.empty(
        len(sites), [(n, f.dtype) for n, f in zip(sites.type.names, fields)]
    )
    for name, field in zip(sites.type.names, fields):
        records[name] = field
    return np.split(records, np.cumsum(site_lists.value_lengths())[:-1])


def _distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``Comparison`` arguments in blocks covering all in-range site pairs of two cells."""
    left_coords, right_coords = (
        np.array([sites[axis] for axis in AXES], float) for sites in (left, right)
    )
    if len(left) * len(right) > BLOCK_DISTANCES:
        left_mask = _is_near_bounding_box(left_coords, right_coords)
        right_mask = _is_near_bounding_box(right_coords, left_coords)
        if not right_mask.any():
            return
        left, left_coords = left[left_mask], left_coords.compress(left_mask, axis=1)
        right, right_coords = right[right_mask], right_coords.compress(
            right_mask, axis=1
        )
    step = BLOCK_DISTANCES // len(right) + 1
    for start in range(0, len(left), step):
        deltas = left_coords[:, start : start + step, None] - right_coords[:, None, :]
        yield left[start : start + step], right, np.square(deltas, out=deltas).sum(
            axis=0
        )


def _is_near_bounding_box(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    closest = points.clip(
        others.min(axis=1, keepdims=True), others.max(axis=1, keepdims=True)
    )
    return ((points - closest) ** 2).sum(axis=0) <= RADIUS_SQUARED
