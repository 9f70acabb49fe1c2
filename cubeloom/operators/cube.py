"""Compute multiple cuboids at once.

Spark's ``cube`` replicates every row once per cuboid. These operators aggregate rows into the base
cuboid first and replicate only its cells. Full cubes are rolled up a few dimensions at a time, so
each step starts from the smaller cuboids produced by the previous step.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    col,
    concat,
    explode,
    grouping_id,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from cubeloom.errors import DefinitionError
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import Measure

DEPTH = "depth"

_DIMENSIONS_PER_STEP = 3


def cube(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    cuboids: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate ``rows`` into every cuboid of ``dimensions``, or only the given ``cuboids``.

    Rolled-up dimensions are null and identified by the ``rolled_up`` bitmask (see ``Lattice``).
    """
    return roll_up(cuboid(rows, dimensions, measures), dimensions, measures, cuboids)


def roll_up(
    cells: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    cuboids: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Compute the same result as ``cube`` from base cells with pre-aggregated ``measures``."""
    lattice = Lattice(dimensions)
    cells = cells.withColumn(ROLLED_UP, lit(0))
    if cuboids is not None:
        return _roll_up_dimensions(
            cells, lattice, set(map(lattice.number, cuboids)), measures
        )
    for offset in range(0, max(len(dimensions), 1), _DIMENSIONS_PER_STEP):
        masks = {
            (bits << offset) & lattice.apex for bits in range(1 << _DIMENSIONS_PER_STEP)
        }
        cells = _roll_up_dimensions(cells, lattice, masks, measures)
    return cells


def hierarchy(
    rows: DataFrame,
    levels: Sequence[str],
    measures: Sequence[Measure],
    within: Sequence[str] = (),
) -> DataFrame:
    """Roll up ``levels`` from the last to the first, for each combination of ``within``.

    ``depth`` is the number of levels a cell groups by; the remaining levels are null.
    """
    dimensions = [*within, *levels]
    prefixes = [[*within, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = (len(levels) - bit_count(ROLLED_UP)).alias(DEPTH)
    return cube(rows, dimensions, measures, prefixes).select(depth, "*").drop(ROLLED_UP)


def build_multi_valued_cube(
    rows: DataFrame,
    array_col: str,
    member_col: str,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Build a cube whose first dimension, ``member_col``, holds distinct ``array_col`` elements.

    Rows with no elements belong to the null member. Summing over members would count a row once
    per element, so every row also contributes to a synthetic "all" member used for the totals.
    """
    null_member = array(lit(None).cast(rows.schema[array_col].dataType.elementType))
    with_members = rows.withColumn("_members", array_except(array_col, null_member))
    members = when(size("_members") > 0, col("_members")).otherwise(null_member)
    exploded = with_members.select(
        "*", posexplode(concat(null_member, members)).alias("_place", member_col)
    )
    exploded = exploded.withColumn("_all_members", col("_place") == 0)

    fixed_dims = ["_all_members", member_col]
    lattice = Lattice(dimensions)
    cuboids = [[*fixed_dims, *lattice.kept(cuboid_id)] for cuboid_id in lattice.cuboids]
    cells = cube(exploded, [*fixed_dims, *dimensions], measures, cuboids)
    member_bit = col("_all_members").cast("int") * len(lattice.cuboids)
    return cells.withColumn(ROLLED_UP, col(ROLLED_UP) + member_bit).drop("_all_members")


def expand_to_cuboids(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each cell into every cuboid without aggregating, for non-mergeable measures.

    Unlike grouping sets, this preserves the input partitioning.
    """
    lattice = Lattice(dimensions)
    expanded = cells.withColumn(ROLLED_UP, explode(sequence(lit(0), lit(lattice.apex))))
    return expanded.withColumns(
        {name: when(lattice.keeps(name), col(name)) for name in dimensions}
    )


def _roll_up_dimensions(
    cells: DataFrame, lattice: Lattice, masks: set[int], measures: Sequence[Measure]
) -> DataFrame:
    """Re-aggregate ``cells`` once for each bitmask of additional dimensions to roll up."""
    if not masks:
        raise DefinitionError("a cube needs at least one cuboid")
    if masks == {0}:
        return merge_cells(cells, [ROLLED_UP, *lattice.dimensions], measures)
    grouping_sets = [[ROLLED_UP, *lattice.kept(mask)] for mask in sorted(masks)]
    merged = cells.groupingSets(grouping_sets, ROLLED_UP, *lattice.dimensions).agg(
        grouping_id().alias("_left_out"),
        *[m.over_cells.alias(m.name) for m in measures]
    )
    cuboid_id = (col(ROLLED_UP) + col("_left_out")).cast("int")
    return merged.withColumn(ROLLED_UP, cuboid_id).drop("_left_out")
