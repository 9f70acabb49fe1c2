"""Closed cubes: full cubes without the redundant cells that cover the same rows as a finer cell."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, max_by, struct, xxhash64

from cubeloom.functions.predicates import all_of
from cubeloom.operators.anchored import (
    expand_cells_by_anchor,
    build_unanchored_cells,
    count_values,
    find_anchors,
)
from cubeloom.operators.cube import roll_up
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import Measure, maximum, minimum
from cubeloom.workspace import checkpoint


def closed_cube(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    code: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return the cells in which every rolled-up dimension has at least two distinct values.

    Null counts as a value. Any other cell covers the same rows as a finer one, so the result is
    lossless. Each cell tracks the minimum and maximum ``code`` of every dimension, which merge like
    any measure. Numeric codes let Spark use hash aggregation instead of sort aggregation. Codes
    are checked first, and a dimension with collisions falls back to its raw values.

    Most cells are aggregated and filtered in the partition that holds their base cells (see
    ``anchored``), so codes are shuffled only for the few unanchored cells.
    """
    lattice = Lattice(dimensions)
    base = checkpoint(cuboid(rows, dimensions, measures))
    counts = count_values(base, lattice)
    colliding_dims = _find_dimensions_with_code_collisions(counts, lattice, code)
    anchors = find_anchors(counts, lattice)
    bound_measures = []
    bounds = {}
    closed_conditions = []
    for position, name in enumerate(dimensions):
        low, high = f"_low{position}", f"_high{position}"
        bound_measures += [minimum(low, low), maximum(high, high)]
        bounds[low] = bounds[high] = (
            struct(name) if name in colliding_dims else code(col(name))
        )
        closed_conditions.append(lattice.keeps(name) | (col(low) != col(high)))
    all_measures = [*measures, *bound_measures]

    def build_full_cube(cells: DataFrame) -> DataFrame:
        merged = merge_cells(cells, dimensions, all_measures) if anchors else cells
        return roll_up(merged, dimensions, all_measures)

    parts = [
        merge_cells(expanded, [ROLLED_UP, *dimensions], all_measures)
        for expanded in expand_cells_by_anchor(base, lattice, anchors, bounds)
    ]
    parts.append(
        build_unanchored_cells(
            base.withColumns(bounds), lattice, anchors, build_full_cube
        )
    )
    return (
        reduce(DataFrame.unionByName, parts)
        .where(all_of(*closed_conditions))
        .drop(*bounds)
    )


def recover_cuboid_from_closed_cube(
    closed_cells: DataFrame,
    dimensions: Sequence[str],
    group_by: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Recover the full cuboid for ``group_by`` from a closed cube with row counts in ``count_col``.

    Of the closed cells contained in a cell, the one with the highest count covers the same rows.
    """
    lattice = Lattice(dimensions)
    names = closed_cells.drop(ROLLED_UP, *dimensions).columns
    measures = [
        Measure(name, max_by(name, count_col), max_by(name, count_col))
        for name in names
    ]
    return merge_cells(
        closed_cells.where(all_of(*map(lattice.keeps, group_by))), group_by, measures
    )


def _find_dimensions_with_code_collisions(
    value_counts: DataFrame, lattice: Lattice, code: Callable[[Column], Column]
) -> set[str]:
    """Return the dimensions in which two distinct values have the same ``code``."""
    names = lattice.dimensions
    code_counts = value_counts.groupBy(
        ROLLED_UP, *[code(col(name)) for name in names]
    ).count()
    cuboid_ids = (
        code_counts.where(col("count") > 1).agg(collect_set(ROLLED_UP)).first()[0]
    )
    return {name for cuboid_id in cuboid_ids for name in lattice.kept(cuboid_id)}
