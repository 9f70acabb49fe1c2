"""Iceberg cubes, which keep only the cells that meet a minimum support threshold.

Nearly all cells of a wide cube group by a high-cardinality dimension, and nearly all of those
fall below the threshold. Each such dimension is therefore used in turn as the *anchor*, or
partition key (after Ross and Srivastava, 1997). Base cells are partitioned by the anchor, and all
cuboids that include it are pruned, aggregated and filtered locally, without another shuffle. The
anchor is then rolled up. What remains at the end is a small, dense cube.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from cubeloom import settings
from cubeloom.operators.cube import roll_up
from cubeloom.operators.cuboid import cuboid, merge_cells
from cubeloom.operators.joins import skew_aware_join
from cubeloom.plans.lattice import ROLLED_UP, Lattice
from cubeloom.plans.measures import Measure, row_count
from cubeloom.workspace import checkpoint


def iceberg_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Measure],
    minimum_support: int,
    many_values: int = 100,
) -> DataFrame:
    """Return the cells of the full cube that contain at least ``minimum_support`` rows.

    Dimensions with cardinality of at least ``many_values`` become anchors. This affects only the
    execution plan, not the result.
    """
    lattice = Lattice(dimensions)
    all_measures = [*measures, row_count("_support")]
    cells = checkpoint(cuboid(df, dimensions, all_measures))
    parts, remaining = [], list(dimensions)
    for anchor, hot_keys in _select_anchor_dimensions(cells, lattice, many_values):
        other_dims = [name for name in remaining if name != anchor]
        grouping_sets = [
            [anchor, *dims] for dims in Lattice(other_dims).up_to(len(other_dims))
        ]
        unskewed = cells
        if hot_keys is not None:
            unskewed = skew_aware_join(
                cells, hot_keys, [anchor], spread_by=dimensions, how="anti"
            )
            skewed = skew_aware_join(
                cells, hot_keys, [anchor], spread_by=dimensions, how="semi"
            )
            parts.append(roll_up(skewed, dimensions, all_measures, grouping_sets))
        parts.append(
            _compute_local_candidates(
                unskewed, lattice, grouping_sets, all_measures, minimum_support
            )
        )
        remaining = other_dims
        typed_null = lit(None).cast(cells.schema[anchor].dataType)
        cells = checkpoint(
            merge_cells(cells.withColumn(anchor, typed_null), dimensions, all_measures)
        )
    parts.append(
        roll_up(
            cells, dimensions, all_measures, Lattice(remaining).up_to(len(remaining))
        )
    )
    candidates = reduce(DataFrame.unionByName, parts)
    return candidates.where(col("_support") >= minimum_support).drop("_support")


def _select_anchor_dimensions(
    cells: DataFrame, lattice: Lattice, many_values: int
) -> list[tuple[str, DataFrame | None]]:
    """Return the high-cardinality dimensions, highest first, each with its hot keys or ``None``.

    A hot key is a value with too many base cells for a single task.
    """
    limit = settings.window_rows(cells.sparkSession)
    dims = lattice.dimensions
    unit_counts = cells.withColumn("_cells", lit(1))
    counts = checkpoint(
        roll_up(unit_counts, dims, [row_count("_cells")], lattice.up_to(1))
    )
    stats = (
        counts.groupBy(ROLLED_UP).agg(count("*"), F.max("_cells")).take(len(dims) + 1)
    )
    hot_keys = counts.where(col("_cells") > limit)
    return [
        (
            name,
            (
                hot_keys.where(lattice.keeps(name)).select(name)
                if max_cells > limit
                else None
            ),
        )
        for cuboid_id, cardinality, max_cells in sorted(stats, key=lambda row: -row[1])
        for name in lattice.kept(cuboid_id)
        if cardinality >= many_values
    ]


def _compute_local_candidates(
    cells: DataFrame,
    lattice: Lattice,
    grouping_sets: list[list[str]],
    measures: Sequence[Measure],
    minimum_support: int,
) -> DataFrame:
    """Compute the cells of an anchor's ``grouping_sets`` that may reach ``minimum_support``.

    If a value is infrequent in combination with the anchor's value, the base cell is pruned from
    every cuboid that includes both dimensions.
    """
    anchor, *other_dims = grouping_sets[0]
    prune_mask = lit(0)
    for name in other_dims:
        pair_support = F.sum("_support").over(Window.partitionBy(anchor, name))
        prune_mask += when(pair_support < minimum_support, lattice.bit(name)).otherwise(
            0
        )
    expanded = (
        cells.repartition(anchor)
        .withColumn("_rare", prune_mask)
        .withColumn(ROLLED_UP, explode(lit([*map(lattice.number, grouping_sets)])))
        .where(col(ROLLED_UP).bitwiseAND(col("_rare")) == col("_rare"))
        .withColumns(
            {name: when(lattice.keeps(name), col(name)) for name in other_dims}
        )
    )
    return merge_cells(expanded, [ROLLED_UP, *lattice.dimensions], measures)
